"""Physical plans: built-in expressions, bounded top-k and pruned scans."""

from __future__ import annotations

from skillmatch.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plan_stays_in_the_jvm(spark, smallest):
    df = queries.match_top10(spark, smallest)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_token_scan_reads_only_token_columns(spark, smallest):
    plan = queries.profile_tokens(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_id:bigint,major:string,skills:array<string>,courses:array<string>,training:int>" in plan


def test_decoding_messages_uses_no_python(spark, smallest):
    plan = _plan(queries.decode_profile_messages(spark, smallest))
    assert "EvalPython" not in plan
