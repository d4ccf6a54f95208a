"""The ingest jobs in DuckDB SQL."""

from feedpulse.sources.schemas import FEED_EVENT, Schema


def build_parse_export_sql(table: str, schema: Schema) -> str:
    """Build a query that returns each export line's ID, parse status and typed fields."""
    raw_exprs = {
        name: rf"nullif(fields[{position}], '\N')"
        for position, name in enumerate(schema, 1)
    }
    typed_exprs = dict(raw_exprs)
    bad_number_conditions = ["fields[2] = '\\N'"]
    parsed_ts = "try_strptime(fields[1], '%Y-%m-%d %H:%M:%S')"
    is_valid_ts = f"strftime({parsed_ts}, '%Y-%m-%d %H:%M:%S') = fields[1] AND year({parsed_ts}) > 0"
    typed_exprs["ts"] = f"CASE WHEN {is_valid_ts} THEN {parsed_ts} END"
    for name, data_type in schema.items():
        if data_type in ("int", "bigint"):
            raw_expr = raw_exprs[name]
            typed_exprs[name] = (
                f"CASE WHEN regexp_full_match({raw_expr}, '-?[0-9]+') THEN try_cast({raw_expr} AS {data_type}) END"
            )
            bad_number_conditions.append(
                f"({raw_expr} IS NOT NULL AND {typed_exprs[name]} IS NULL)"
            )
    columns = ", ".join(
        f"CASE WHEN status = 'ok' THEN {expr} END AS {name}"
        for name, expr in typed_exprs.items()
    )
    return f"""
    SELECT line_id, status, {columns}
    FROM (SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'blank'
                         WHEN fields[1] = 'time' THEN 'header'
                         WHEN len(fields) != {len(schema)} THEN 'bad_shape'
                         WHEN {typed_exprs["ts"]} IS NULL THEN 'bad_time'
                         WHEN {" OR ".join(bad_number_conditions)} THEN 'bad_number'
                         ELSE 'ok' END AS status
          FROM (SELECT *, string_split(line, chr(9)) AS fields FROM {table}))"""


_FEED_FIELDS = ", ".join(FEED_EVENT)

FEED_MERGE_COUNTS = f"""
WITH offers AS (SELECT {_FEED_FIELDS} FROM ({build_parse_export_sql("feed_export", FEED_EVENT)}) WHERE status = 'ok'),
inserts AS (SELECT * FROM offers EXCEPT SELECT {_FEED_FIELDS} FROM feed_actions),
kinds AS (
    SELECT ts, 'stored' AS kind FROM feed_actions
    UNION ALL SELECT ts, 'offered' FROM offers UNION ALL SELECT ts, 'inserted' FROM inserts)
SELECT ts::DATE AS event_date, count(*) FILTER (kind = 'stored') AS rows_before,
       count(*) FILTER (kind = 'offered') AS offered, count(*) FILTER (kind = 'inserted') AS inserted,
       count(*) FILTER (kind != 'offered') AS rows_after
FROM kinds GROUP BY ALL"""
