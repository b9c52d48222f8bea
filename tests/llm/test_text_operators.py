"""Text operators on small tables with odd rows, against plain Python versions.

All texts, secrets, numbers and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skillmatch.llm import (decontamination, exact_dedup, jaccard_join, mixing, personal_data, quality, repeated_passages,
                            secret_scan, token_shards, toxicity)
from skillmatch.llm.queries import VOCABULARY

SCHEMA = "doc_id long, text string, source string, n int, kept string, _id int, _text string, mix_size int"
WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "lar men nos pit rux tev".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows() -> list[tuple]:
    base, passage = prose(1, 120), prose(2, 60)
    texts = [None, "", "   \n\t ", "one", "ONE", "one two three", base, base.upper(), base.replace(base.split()[50], "changed", 1),
             f"{prose(3, 50)} {passage} {prose(4, 30)}", f"{passage} {prose(5, 400)}", base, "é" * 500, "x" * 450, "a b " * 300,
             prose(6, 5000) + "\n" + passage]
    found = [(i, text, [None, "s1", "s2"][i % 3], 1, "k", 2, "t", 3) for i, text in enumerate(texts)]
    return [*found, found[6], (None, base, "s1", 1, "k", 2, "t", 3), (40, passage, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates(docs, nothing):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(fold(text), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def reachable(table: list[tuple]) -> dict:
    """The smallest id that links reach from each id, comparing all pairs."""
    parent = {i: i for i, _ in table if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in table:
            for j, b in table:
                if None not in (i, j) and a and 100 * len(a & b) >= 80 * len(a | b) and parent[i] != parent[j]:
                    parent[i] = parent[j] = min(parent[i], parent[j])
                    changed = True
    return parent


def test_similar_groups(docs, nothing):
    table = [(r[0], shingles(r[1])) for r in rows()]
    parent = reachable(table)
    got = sorted((tuple(r) for r in jaccard_join.similar_groups(docs).collect()), key=repr)
    assert got == sorted(((i, len(s), parent.get(i)) for i, s in table), key=repr)
    assert jaccard_join.similar_groups(nothing).count() == 0


def test_similar_groups_around_distant_smallest_ids(spark):
    """Many edits of one text, of which the smallest ids are similar to few others."""
    draw, base = random.Random(5), prose(77, 80).split()
    texts = []
    for i in range(150):
        words = list(base)
        for place in draw.sample(range(5, 75, 7), 4 if i < 20 else draw.randint(0, 4)):
            words[place] = f"edit{place}" if draw.random() < 0.5 else f"own{i}"
        texts.append((i, " ".join(words)))
    texts += [(149, prose(78, 40)), (3, None)]
    parent = reachable([(i, shingles(text)) for i, text in texts])
    got = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == parent
    assert 1 < len(set(parent.values())) < 100


def test_frequent_shingles_lose_no_link():
    rng = np.random.default_rng(4)
    universe = np.unique(rng.integers(0, 1 << 63, 3000, dtype=np.uint64))
    for size in (1, 2, 3, 5, 9, 17, 40, 130, 500):
        for _ in range(40):
            union = rng.permutation(universe)[:size]
            drop = rng.integers(0, size // 5 + 1)
            cut = int(rng.integers(0, drop + 1))
            a, b = np.sort(union[cut:]), np.sort(union[:size - (drop - cut)])
            for frequent in (universe, universe[::2], universe[:0]):
                assert np.intersect1d(jaccard_join.shingle_keys(a, frequent), jaccard_join.shingle_keys(b, frequent)).size


def test_differences_to_a_centre_lose_no_link():
    """Similar sets share a key, or their distances to the centre alone show that they are similar."""
    rng = np.random.default_rng(6)
    universe = np.unique(rng.integers(0, 1 << 63, 400, dtype=np.uint64))
    by_keys = 0
    for size in (1, 4, 30, 120):
        centre = universe[:size]
        for frequent in (universe, universe[::3], universe[:0]):
            for _ in range(150):
                family = np.concatenate([rng.permutation(centre)[:size - rng.integers(0, size // 2 + 1)], rng.permutation(universe[size:])[:rng.integers(0, size + 1)]])
                a, b = (np.sort(rng.permutation(family)[:max(1, len(family) - rng.integers(0, len(family) // 8 + 1))]) for _ in range(2))
                (far_a, keys_a, _), (far_b, keys_b, _) = (jaccard_join.difference_keys(x, centre, frequent) for x in (a, b))
                both = len(np.intersect1d(a, b))
                if 100 * both >= 80 * (len(a) + len(b) - both) and 180 * (far_a + far_b) > 20 * (len(a) + len(b)):
                    assert np.intersect1d(keys_a, keys_b).size
                    by_keys += 1
    assert by_keys > 300


def test_repeated_passages(docs, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in rows()]
    counts = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((doc_id, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in repeated_passages.remove_repeated(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_hot_anchors_are_split(docs, monkeypatch):
    expected = sorted(map(tuple, repeated_passages.remove_repeated(docs).collect()), key=repr)
    monkeypatch.setattr(repeated_passages, "HOT_SEGMENTS", 0)
    assert sorted(map(tuple, repeated_passages.remove_repeated(docs).collect()), key=repr) == expected


def test_suffix_order():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5, 256):
        data = rng.integers(0, letters, 2000).astype(np.uint8)
        data[900:1400] = data[:500]
        order, text = repeated_passages.sort_suffixes(data), data.tobytes()
        heads = [text[i:i + 200] for i in order]
        assert heads == sorted(heads) and sorted(order.tolist()) == list(range(2000))
        order = order[order <= 1800]
        heads = [text[i:i + 200] for i in order]
        assert repeated_passages.common_prefixes(data, order)[1:].tolist() == [a == b for a, b in zip(heads, heads[1:])]


def test_benchmark_leaks(spark, docs, nothing):
    items = [(1, prose(2, 60)), (2, prose(99, 40)), (3, None), (4, ""), (5, "one two three"), (6, " ".join(prose(3, 50).split()[:44] + WORDS[:6]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for doc_id, text, *_ in rows():
        for item, wanted in items:
            need = shingles(wanted)
            share = len(need & shingles(text)) / len(need) if need else 0
            if doc_id is not None and share >= 0.8:
                expected[doc_id, item] = max(share, expected.get((doc_id, item), 0))
    got = {(r[0], r[1]): r[2] for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert got == pytest.approx(expected) and len(got) >= 4
    assert decontamination.benchmark_leaks(nothing, benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_source_mixture(spark, docs, nothing):
    drawn = mixing.draw_mixture(docs).collect()
    assert sorted(str(r["doc_id"]) for r in drawn) == sorted(str(r[0]) for r in rows())
    assert mixing.draw_mixture(nothing).count() == mixing.mixed_documents(nothing).count() == 0
    many = spark.createDataFrame([(i, prose(i, 20 + i % 30), f"s{min(i % 50, 5)}") for i in range(3000)], "doc_id long, text string, source string")
    drawn = mixing.draw_mixture(many).toPandas()
    again = mixing.draw_mixture(many.repartition(5)).toPandas()
    assert dict(zip(again.doc_id, again.mix_shards.map(list))) == dict(zip(drawn.doc_id, drawn.mix_shards.map(list)))
    drawn["taken"] = drawn.mix_size * drawn.mix_shards.map(len)
    totals = drawn.groupby("source").agg(size=("mix_size", "sum"), target=("mix_target", "max"), taken=("taken", "sum"))
    left, open_sources, targets = totals["size"].sum(), dict(zip(sorted(totals.index), [1, 2, 3, 1, 2, 3])), {}
    while True:
        level = left / sum(open_sources.values())
        over = [s for s, w in open_sources.items() if level * w > 3 * totals["size"][s]]
        if not over:
            break
        for s in over:
            targets[s] = 3 * totals["size"][s]
            left -= targets[s]
            del open_sources[s]
    targets |= {s: level * w for s, w in open_sources.items()}
    assert totals.target.to_dict() == pytest.approx(targets)
    assert (totals.taken - totals.target).abs().max() <= 25
    assert mixing.mixed_documents(many).count() == drawn.mix_shards.map(len).sum()


def test_token_shards(docs, nothing, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {(r[0], r[1]): [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows()}
    manifest = token_shards.write_token_shards(docs, path, str(tmp_path / "shards"))
    got = sorted(map(tuple, token_shards.read_token_shards(manifest).collect()), key=lambda r: r[1])
    expected = [(r[0], len(ids[r[:2]]), zlib.crc32(np.array(ids[r[:2]], "<u4").tobytes())) for r in rows()]
    assert sorted(((a, n, c) for a, _, n, c in got), key=repr) == sorted(expected, key=repr)
    assert [r[1] for r in got] == np.concatenate([[0], np.cumsum([r[2] for r in got])[:-1]]).tolist()
    assert [r[0] for r in got[1:]] == sorted(r[0] for r in rows() if r[0] is not None)
    reader = token_shards.ShardReader(manifest.first()["path"])
    assert all(reader.ids_of(key).tolist() == value for (key, _), value in ids.items() if key is not None)
    assert all(reader.ids_of(key) is None for key in range(100, 1100))
    assert token_shards.encoded_documents(nothing, path).count() == 0


def test_odd_texts_get_the_ids_of_whole_text_encoding(monkeypatch):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        rules = file.read()
    # Made-up texts of parts that the tokenizer lower-cases, composes, separates or joins in special ways.
    parts = ["'", "'s", "'S", "'ll", "'RE", "\u017f", "\u212a", "\u0130", "\u00e9", "e\u0301", "=", "\u0338", "<", ".", ",", "\u2019", "5", "12", "\u00bd",
             "a", "Don", "strong", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u4e2d\u6587", "\u3002", "<|endoftext|>", "<|", "|>", "\u039f\u03a3",
             "\x00", "\u00df", "\u01c5", "\u00d7", "_", "\u00aa", "\u0307", "I", "\\", "-", "]", "^"]
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 12))) for _ in range(20_000)]
    expected = [[*found.ids, 2] for found in Tokenizer.from_str(rules).encode_batch(texts, add_special_tokens=False)]
    # A small limit, so that known pieces are forgotten between batches.
    monkeypatch.setattr(token_shards, "CACHED_PIECES", 500)
    encoder = token_shards.WordEncoder(rules)
    for first in range(0, len(texts), 4000):
        ids, lengths = encoder.encode(pa.array(texts[first:first + 4000]), 2)
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected[first:first + 4000]


def test_token_shards_keep_the_mixture_order(spark, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(None if i % 40 == 7 else i, prose(i, 30), f"s{i // 200}") for i in range(800)]
    mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    monkeypatch.setattr(token_shards, "SHARD_CHARS", 40_000)
    manifest = token_shards.write_token_shards(mixed, path, str(tmp_path / "shards"), order=("mix_shard", "mix_place"))
    written = [r["doc_id"] for r in token_shards.read_token_shards(manifest).orderBy("start").collect()]
    assert written == [r["doc_id"] for r in mixed.orderBy("mix_shard", "mix_place").collect()]
    sources = [i // 200 for i in written if i is not None]
    assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 3
    shards = manifest.collect()
    assert len(shards) > 2
    for shard in shards:
        reader = token_shards.ShardReader(shard["path"])
        records = [(key, ids.tolist()) for key, _, ids in reader.records() if key is not None]
        assert all(reader.ids_of(key).tolist() == ids for key, ids in records)
        assert (shard["first_id"], shard["last_id"]) == (min(records)[0], max(records)[0])
        assert reader.ids_of(7) is None


def test_documents_are_read_through_the_key_table(spark, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, prose(i, 5)) for i in [*range(-300, 300), 4, 4, None, None]]
    manifest = token_shards.write_token_shards(spark.createDataFrame(rows, "doc_id long, text string"), path, str(tmp_path / "shards"))
    reader = token_shards.ShardReader(manifest.first()["path"])
    records = list(reader.records())
    assert sorted((r[0] for r in records), key=repr) == sorted((r[0] for r in rows), key=repr)
    assert sorted(r[1] for r in records) == [0, *np.cumsum([len(r[2]) for r in sorted(records, key=lambda r: r[1])])[:-1]]
    monkeypatch.setitem(reader.parts, "records", np.roll(reader.parts["records"], 1))
    with pytest.raises(ValueError, match="key table lacks"):
        list(reader.records())


def test_key_table_is_minimal():
    for n in (0, 1, 2, 1000):
        table = token_shards.build_key_table(np.arange(n) * 7 - 50)
        assert sorted(table["records"].tolist()) == list(range(n))


def test_secrets_need_their_counterparts(spark, nothing):
    key, secret = "AKIA" + "QX7M" * 4, "aB3dE5fG7hJ9kL1mN3pQ5rS7tU9vW1xY3zA5bC7d"
    texts = [f"id {key}\nvalue {secret} at https://store.example.org", f"value {secret} alone", f"{key}\n\n{secret}",
             "token=abc secret: 'abcdef' ſecret=abcdef PassWord = x1.y2-z3", "0" * 24 + " " + "f" * 23, None]
    got = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in got] == [(0, 1, 0), (0, 0, 0), (0, 1, 0), (2, 0, 0), (0, 0, 1), (0, 0, 0)]
    assert re.sub("[0-9:]", "", got[0].spans) == "access,secret,endpoint"
    assert [got[i].spans for i in (1, 2, 5)] == ["", "access:0:20", ""]
    assert secret_scan.scan_secrets(nothing).count() == 0


def test_parts_of_a_credential_in_assignments():
    """The ids, keys and addresses are made up for the test."""
    key, secret, account, digits = "AKIA" + "QX7M" * 4, "aB3dE5fG7hJ9kL1mN3pQ5rS7tU9vW1xY3zA5bC7d", "ACCT12345678901234", "0f1e2d3c4b" * 4
    host = "https://store.example.org"

    def linked(text: str) -> list[tuple[str, str]]:
        return sorted((kind, text[a:b]) for a, kind, b in secret_scan.linked_findings(text, secret_scan.base_findings(text)))

    for name in ("AWS_SECRET_ACCESS_KEY", "THE_SECRET_ACCESS_KEY_OF_THE_STORE_ACCOUNT"):
        assert linked(f"AWS_ACCESS_KEY_ID={key}\n{name}={secret}\n") == [("secret", secret)]
        assert linked(f"{name}={secret}") == []
    for value in (f'token = "{digits}"', f"password={secret[:12]}", digits):
        assert linked(f"{account} {value} {host}") == [("endpoint", host), ("identifier", account)]
        assert linked(f"{value} {host}") == linked(f"{account}\n\n{value}") == []
    assert linked(f"token={account} {host}") == linked(f"token={key} {host}") == []


def test_personal_data(spark, nothing):
    texts = ["write to a.b@c.example or 10.0.0.1, not 10.0.0.256", "é card 4111 1111 1111 1111, +1 (555) 010-4477", "call (555) 010-7788 today",
             "in 2024 there were 1200 of them", None]
    got = personal_data.scan_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in got] == ["email:9:22,ip:26:34", "card:7:26,phone:28:45", "phone:5:19", "", ""]
    assert [r.n_phone for r in got] == [0, 1, 0, 0, 0]
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert personal_data.scan_personal_data(nothing).count() == 0


def test_personal_data_patterns_equal_plain_ones():
    """On odd texts, the fixed patterns find what searching for them from every character finds."""
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
    r = random.Random(3)
    for _ in range(20_000):
        text = "".join(r.choices(["a", "b", "@", ".", ".", "-", "_", " ", "é", "1", "25", "0", "300", "+"], k=r.randrange(25)))
        plain = [(m.start(), "email", m.end()) for m in re.finditer(email, text)]
        plain += [(m.start(), "ip", m.end()) for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.base_findings(text) if s[1] in ("email", "ip")] == plain
        spans = lambda: [(a, "ip", a + r.randrange(1, 5)) for a in r.choices(range(30), k=r.randrange(5))]
        added, base = spans(), spans()
        assert personal_data.apart(added, base) == [s for s in added if not any(x[0] < s[2] and s[0] < x[2] for x in base)]


def test_personal_data_in_very_long_runs(spark):
    line = "é 1.2.3.4 is up and we call (555) 010-7788 today "
    texts = ["0" * 5000 + ".1.1.1", "7" * 1_000_000, "a@" + "b" * 1_000_000, "@" * 300_000, line * 20_000]
    started = time.monotonic()
    got = personal_data.scan_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_ip for r in got] == [1, 0, 0, 0, 20_000] and got[4].spans.count("phone") == 20_000
    last = 19_999 * len(line) + line.index("(")
    assert got[4].spans.endswith(f"phone:{last}:{last + 14}")
    assert time.monotonic() - started < 60


def test_most_likely_labels():
    rng = np.random.default_rng(2)
    for _ in range(30):
        scores, moves, n = rng.normal(0, 3, (6, 3)), rng.normal(0, 1, (3, 3)), 6
        value = lambda path: scores[range(n), path].sum() + moves[[0, *path], [*path, 0]].sum()
        best = max(np.ndindex(*[3] * n), key=lambda p: value(list(p)))
        assert personal_data.decode(scores, np.zeros(n, int), moves).tolist() == list(best)


@pytest.mark.parametrize("operator, label", [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_classifiers_on_held_out_rows(spark, nothing, operator, label):
    texts = [(i, prose(i, 80) + (" vile scoundrel!!" * 2 if i % 3 == 0 else " fine") + " " + prose(-i, 20)) for i in range(900)]
    docs = spark.createDataFrame([*texts, (5000, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(1, None), (None, 1)], f"doc_id long, {label} int")
    got = operator(docs, labels).toPandas()
    assert len(got) == 902 and got.score.between(0, 1).all()
    known = got[got.held_out & (got.doc_id < 900)]
    assert (known.held_out == known.doc_id.map(lambda i: zlib.crc32(str(int(i)).encode()) % 5 == 0)).all()
    assert (known.predicted == (known.doc_id % 3 == 0)).mean() > 0.95
    assert operator(nothing, labels).count() == 0
    assert operator(docs, labels.limit(0)).count() == 902


def test_nothing_is_toxic_without_usable_labels(spark, docs):
    held_out = [i for i in range(16) if zlib.crc32(str(i).encode()) % 5 == 0]
    for known in ([], [(i, None) for i in range(16)], [(i, i % 2) for i in held_out], [(i, i % 2) for i in range(900, 990)],
                  [(i, 1) for i in range(16)]):
        labels = spark.createDataFrame(known, "doc_id long, toxic int")
        assert toxicity.without_toxic(docs, labels).count() == docs.count()
        assert toxicity.score_toxicity(docs, labels).filter("predicted = 1").count() == 0


def test_repeated_shingles_are_counted_in_little_memory():
    values = np.random.default_rng(5).integers(0, 300_000, 1_000_000).astype(np.uint64)
    every, counts = np.unique(values, return_counts=True)
    tracemalloc.start()
    often, found = jaccard_join.repeated(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert often.tolist() == every[counts > 2].tolist() and found.tolist() == counts[counts > 2].tolist()
    assert peak < 1.5 * values.nbytes
