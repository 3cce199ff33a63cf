"""Column expressions used by the migration. All run inside the JVM (no Python per row)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading number of a text the way the legacy database reads text in a numeric context:
# optional spaces or tabs, optional sign, digits with an optional fraction, optional exponent.
LEADING_NUMBER = r"^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
_INTEGER_TEXT = r"^[+-]?\d+$"
# Doubles from here on are beyond the range of bigint.
_BIGINT_LIMIT = 2.0 ** 63


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_columns(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Select and rename: ``{target: source column or expression}``; one source may feed
    several targets."""
    return df.select([_col(src).alias(dst) for dst, src in mapping.items()])


def split_by_kind(df: DataFrame, column: str, kinds) -> dict[str, DataFrame]:
    """One filtered frame per value of a discriminator column (exact, case-sensitive)."""
    return {k: df.filter(F.col(column) == F.lit(k)) for k in kinds}


def filter_keys(df: DataFrame, column: str, keys) -> DataFrame:
    """Keep rows whose attribute key is one of ``keys`` (pushed to the Parquet scan)."""
    return df.filter(F.col(column).isin(list(keys)))


def leading_number_text(c) -> Column:
    """The leading-number text of ``c``: '' when there is none, NULL for NULL."""
    return F.regexp_extract(_col(c), LEADING_NUMBER, 1)


def coerce_number(c) -> Column:
    """Read the leading number of a text as a double; none gives 0, NULL stays NULL."""
    t = leading_number_text(c)
    return F.when(t == "", F.lit(0.0)).otherwise(t.try_cast("double"))


def coerce_integer(c, none_as_zero: bool = True) -> Column:
    """The whole-number id a loose text can equal, or NULL.

    Integer text is cast exactly (no detour through a double); a fraction or exponent that
    still denotes a whole number is accepted; '12.5' matches no id. Text without a leading
    number gives 0 (or NULL with ``none_as_zero=False``).
    """
    t = leading_number_text(c)
    num = t.try_cast("double")
    whole = (num == F.floor(num)) & (num >= -_BIGINT_LIMIT) & (num < _BIGINT_LIMIT)
    return (F.when(t == "", F.lit(0 if none_as_zero else None).cast("bigint"))
            .when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))
            .when(whole, num.cast("bigint")))


def recode_values(c, mapping: Mapping[str, str]) -> Column:
    """Replace listed values, leaving every other value (and NULL) unchanged."""
    c = _col(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)) if out is None else out.when(c == F.lit(src), F.lit(dst))
    return c if out is None else out.otherwise(c)


def flag_equals(c, value) -> Column:
    """True only when ``c`` equals ``value``; NULL gives false."""
    return _col(c).eqNullSafe(F.lit(value))


def default_if_null(c, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def choose_fallback(primary, fallback, test: str = "numeric") -> Column:
    """Take ``primary`` when it is numerically true (its leading number is non-zero), else
    ``fallback``. ``test="not_null"`` is a plain coalesce."""
    p = _col(primary)
    if test == "not_null":
        return F.coalesce(p, _col(fallback))
    return F.when(coerce_number(p) != 0, p).otherwise(_col(fallback))


def relativize_url(c, base: str) -> Column:
    """Remove every case-sensitive occurrence of ``base``; NULL stays NULL."""
    if not base:
        return _col(c)
    return F.replace(_col(c), F.lit(base), F.lit(""))


def match_collated(c, values, collation: str) -> Column:
    """Equality with any of ``values`` under a collation (e.g. case/accent/trailing-space blind)."""
    return F.collate(_col(c), collation).isin([F.collate(F.lit(v), collation) for v in values])


def collation_key(c, collation: str) -> Column:
    return F.collate(_col(c), collation)


def concat_with_timestamp(text, ts, sep: str = "_") -> Column:
    """``text + sep + ts`` formatted as 'yyyy-MM-dd HH:mm:ss'."""
    return F.concat(_col(text), F.lit(sep), F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"))


# Seconds after the epoch that a timestamp can hold, and days that a date can.
_TIMESTAMP_SECONDS = 9.2e12
_DATE_DAYS = 2147000000


def epoch_to_date(c, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of the instant N seconds after the epoch, N being the leading
    number of the text (none gives 0). A negative N or a NULL text gives NULL.

    Instants too late for a timestamp get their date in UTC."""
    n = coerce_number(c)
    ok = (n >= 0) & (n < _TIMESTAMP_SECONDS)
    days = F.floor(n / 86400)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = epoch + F.make_dt_interval(
        days=F.when(ok, days).cast("int"), secs=F.when(ok, n - days * 86400).cast("decimal(18,6)"))
    local = utc_wall if tz.upper() in ("UTC", "Z", "+00:00") else \
        F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    late = (n >= _TIMESTAMP_SECONDS) & (days < _DATE_DAYS)
    return F.when(ok, F.to_date(local)).when(
        late, F.date_add(F.lit("1970-01-01").cast("date"), F.when(late, days).cast("int")))


def conform_to_schema(df: DataFrame, schema, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Align to a target schema: take columns by name, cast them, and fill omitted ones with
    their default or NULL."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(cols)


def restrict_columns(df: DataFrame, allow=None, hide=()) -> DataFrame:
    """Keep only ``allow`` (when given) and drop ``hide``."""
    if allow is not None:
        df = df.select(*allow)
    return df.drop(*hide)
