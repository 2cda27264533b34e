"""DuckDB reference SQL for the column group queries."""

from fathomkit.schema import SIGNAL_COLUMNS

SIGNALS_LIST = "[" + ", ".join(f"'{c}'" for c in SIGNAL_COLUMNS) + "]"


def folder_sql(col: str) -> str:
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    s = f"lower({s})"
    s = f"regexp_replace({s}, '[^a-z0-9._-]+', '_', 'g')"
    s = f"regexp_replace({s}, '_+', '_', 'g')"
    s = f"regexp_replace({s}, '^_+|_+$', '', 'g')"
    return f"CASE WHEN {s} = '' THEN 'out' ELSE {s} END"


GROUP_FOLDER_NAMES_SQL = f"""
SELECT config, group_name, {folder_sql('group_name')} AS folder
FROM (SELECT DISTINCT config, group_name FROM signal_groups)
"""

KEYWORD_GROUP_MEMBERSHIP_SQL = f"""
SELECT DISTINCT group_name, c AS column_name
FROM (SELECT group_name, entry, unnest({SIGNALS_LIST}) AS c FROM signal_groups
      WHERE config = 'keyword' AND entry IS NOT NULL)
WHERE contains(lower(c), lower(entry))
"""

EXACT_MEMBERSHIP = f"""
SELECT DISTINCT group_name, entry AS column_name FROM signal_groups
WHERE config = 'exact' AND list_contains({SIGNALS_LIST}, entry)
"""


def split_groups_sql(membership: str) -> str:
    picks = ", ".join(f"CASE WHEN list_contains(cols, '{c}') THEN t.{c} END AS {c}" for c in SIGNAL_COLUMNS)
    any_member = " OR ".join(f"(list_contains(cols, '{c}') AND t.{c} IS NOT NULL)" for c in SIGNAL_COLUMNS)
    return f"""
WITH g AS (SELECT group_name, list(column_name) AS cols FROM ({membership}) GROUP BY group_name)
SELECT g.group_name, {folder_sql('g.group_name')} AS folder, t.timestamp_utc, t.seq, t.run_id, t.source, {picks}
FROM telemetry t CROSS JOIN g WHERE {any_member}
"""


SPLIT_BY_GROUP_SQL = split_groups_sql(EXACT_MEMBERSHIP)
SPLIT_BY_KEYWORD_GROUP_SQL = split_groups_sql(KEYWORD_GROUP_MEMBERSHIP_SQL)
