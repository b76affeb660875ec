"""SQL fragments shared by the checking statements (DuckDB dialect)."""

DISTINCT_MOVEMENTS = "m AS (SELECT DISTINCT * FROM movements)"

# The time text of unplug_hourTime: the value, or the $date string of a JSON object.
TIME_TEXT = (
    "CASE WHEN regexp_matches(unplug_hourTime, '^\\s*\\{') AND json_valid(unplug_hourTime) "
    "THEN json_extract_string(unplug_hourTime, '$.\"$date\"') ELSE unplug_hourTime END"
)


def instant(text: str) -> str:
    """Strict instant of a time text (TIMESTAMPTZ), null when it does not qualify."""
    norm = f"regexp_replace({text}, 'Z$', '+00:00')"
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}"
        f"(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:?\\d{{2}})') THEN coalesce("
        f"try_strptime({norm}, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime({norm}, '%Y-%m-%dT%H:%M:%S%z')) END"
    )


UNPLUG_INSTANT = instant(f"({TIME_TEXT})")
LOCAL_TS = f"timezone('Europe/Madrid', {UNPLUG_INSTANT})"
