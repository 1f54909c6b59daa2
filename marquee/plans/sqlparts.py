"""SQL fragments (DuckDB dialect) shared by the reference SQL of the jobs."""

# Accepted event time text, as in marquee.functions.time.EVENT_TIME_PATTERN.
_EVENT_TIME_RE = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|\+00:00)?$"


def event_time(col: str) -> str:
    """SQL for the parsed UTC event time of a text column (TIMESTAMPTZ or NULL)."""
    return (f"(CASE WHEN regexp_full_match({col}, '{_EVENT_TIME_RE}') "
            f"THEN timezone('UTC', TRY_CAST(regexp_replace({col}, '{_EVENT_TIME_RE}', '\\1 \\2') "
            f"AS TIMESTAMP)) END)")


def utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def hour_start(expr: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {expr})))"


def day_start(expr: str) -> str:
    return f"timezone('UTC', date_trunc('day', timezone('UTC', {expr})))"


def genre_list(col: str) -> str:
    """Trimmed, non-empty '|' items; [] for NULL and '(no genres listed)'."""
    return (f"(CASE WHEN {col} IS NULL OR trim({col}) = '(no genres listed)' THEN []::VARCHAR[] "
            f"ELSE list_filter(list_transform(string_split({col}, '|'), lambda x: trim(x)), lambda x: x <> '') END)")


def hashed_counts(text: str, dim: int = 64) -> str:
    """Token counts per hash bucket of a text (see marquee.functions.vectors)."""
    buckets = (f"list_transform(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{Nd}}]+'), "
               f"lambda t: CAST(CAST('0x' || substr(md5(t), 1, 8) AS UBIGINT) % {dim} AS INTEGER))")
    return (f"list_transform(list_reduce(list_prepend(list_transform(range({dim}), lambda z: 0.0), "
            f"list_transform({buckets}, lambda b: [CAST(b AS DOUBLE)])), "
            f"lambda acc, x: list_transform(acc, lambda v, i: CASE WHEN i - 1 = x[1] THEN v + 1 ELSE v END)), "
            f"lambda c: CAST(c AS DOUBLE))")
def unit(counts: str) -> str:
    """Scale a DOUBLE[] to unit length; all zeros stay zeros."""
    n = f"sqrt(list_dot_product({counts}, {counts}))"
    return f"(CASE WHEN {n} > 0 THEN list_transform({counts}, lambda c: c / {n}) ELSE list_transform({counts}, lambda c: c * 0.0) END)"
