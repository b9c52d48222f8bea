"""DuckDB SQL stating the results of some named queries, keyed by query name.

Each statement lives beside the code it tests; this module only collects them.
"""

from ..operators.profiles import (PROFILE_ROW_QUARANTINE_SQL, PUBLISH_BATCHES_SQL, PUBLISH_HIGH_WATER_MARK_SQL,
                                  SERVING_PROFILES_SQL, TYPED_PROFILE_ROWS_SQL)
from ..operators.requests import FORM_REQUESTS_SQL
from ..operators.tokens import PROFILE_TOKENS_SQL, PROFILES_WITHOUT_TOKENS_SQL

ORACLE_SQL: dict[str, str] = {
    "serving_profiles": SERVING_PROFILES_SQL,
    "profile_tokens": PROFILE_TOKENS_SQL,
    "profiles_without_tokens": PROFILES_WITHOUT_TOKENS_SQL,
    "form_requests": FORM_REQUESTS_SQL,
    "publish_high_water_mark": PUBLISH_HIGH_WATER_MARK_SQL,
    "publish_batches": PUBLISH_BATCHES_SQL,
    "typed_profile_rows": TYPED_PROFILE_ROWS_SQL,
    "profile_row_quarantine": PROFILE_ROW_QUARANTINE_SQL,
}
