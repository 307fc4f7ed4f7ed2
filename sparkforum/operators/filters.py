"""Projections, row filters, regex matching, sampling, anonymisation and
tag binning. All are narrow (no shuffle) except where noted."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from sparkforum.functions.hashing import portable_unit, seeded_unit
from sparkforum.functions.text import full_match, is_blank

DEFAULT_GREP_PATTERN = "^[a-zA-Z]+$"

# The tags that get their own output, compared ignoring letter case.
DEFAULT_TAG_BINS = ("hadoop", "hive", "hbase", "pig")


def project_fields(df: DataFrame, keep: Sequence[str] | None = None,
                   add: Mapping[str, Column] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Select fields, add computed or constant ones, remove others."""
    out = df.select(*keep) if keep is not None else df
    if add:
        out = out.withColumns(dict(add))
    drop = list(drop)
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, predicate: Column | None = None, not_blank: Iterable[str] = ()) -> DataFrame:
    """Keep rows passing ``predicate`` whose ``not_blank`` columns hold some
    non-space character. A null predicate result drops the row."""
    cond = F.lit(True) if predicate is None else predicate
    for c in not_blank:
        cond = cond & ~is_blank(F.col(c))
    return df.where(cond)


def grep_full_match(df: DataFrame, col: str, pattern: str = DEFAULT_GREP_PATTERN) -> DataFrame:
    """Rows whose whole value matches the Java regular expression."""
    return df.where(full_match(F.col(col), pattern))


def sample_bernoulli(df: DataFrame, fraction: float = 0.5, seed: int | None = None,
                     key: Sequence[str] | str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``key``, the decision is a seeded hash of the key columns: equal keys
    are kept or dropped together, and the same seed keeps the same rows
    however the data is partitioned. For one key column the hash is the
    portable MD5-based one, so the sample can be reproduced in SQL. Without it, Spark's Bernoulli sampler is
    used, repeatable for a seed over the same input layout.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    if seed is None:
        raise ValueError("a keyed sample needs a seed")
    if isinstance(key, str):
        return df.where(portable_unit(seed, F.col(key)) < F.lit(fraction))
    return df.where(seeded_unit(seed, *[F.col(k) for k in key]) < F.lit(fraction))


def anonymize(df: DataFrame, drop: Iterable[str], to_date: Mapping[str, str] | None = None) -> DataFrame:
    """Remove identifying fields and cut timestamps to dates.

    ``to_date`` maps each timestamp column to the name of its date column.
    """
    out = df.drop(*list(drop))
    for src, dst in (to_date or {}).items():
        out = out.withColumn(dst, F.to_date(F.col(src)))
        if dst != src:
            out = out.drop(src)
    return out


def bin_by_tag(df: DataFrame, col: str, bins: Sequence[str] = DEFAULT_TAG_BINS, out: str = "bin") -> DataFrame:
    """Rows whose whole tag equals one of ``bins`` ignoring letter case, with
    ``out`` set to the lower-case tag followed by ``-tag``. Nothing is
    trimmed, so padded or comma-joined tags are dropped."""
    lowered = F.lower(F.col(col))
    return (df.where(lowered.isin([b.lower() for b in bins]))
              .withColumn(out, F.concat(lowered, F.lit("-tag"))))


def anonymize_and_distinct(df: DataFrame, id_col: str, seed: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Two outputs of one input: the rows without ``id_col`` in random
    order (timestamps are kept), and the distinct non-null ids.

    Persist the input first when both are written, so it is read once.
    """
    from sparkforum.operators.ordering import shuffle_rows

    anonymous = shuffle_rows(anonymize(df, drop=[id_col]), seed=seed)
    ids = df.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    return anonymous, ids
