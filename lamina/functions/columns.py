"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label names of the skin dataset by label value (the scorecard column names).
SKIN_CLASS_NAMES = {0: "background", 1: "surface", 2: "jde", 3: "corneous"}

# Bits per coordinate when (z, y, x) is packed into one BIGINT.
PACK_BITS = 20


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_label(r: str | Column = "r", g: str | Column = "g", b: str | Column = "b") -> Column:
    """RGB reference mask -> label; any non-zero channel counts and the later
    channel wins (blue over green over red)."""
    return (F.when(col(b) > 0, F.lit(3))
            .when(col(g) > 0, F.lit(2))
            .when(col(r) > 0, F.lit(1))
            .otherwise(F.lit(0)))


def argmax_index(probs: str | Column) -> Column:
    """0-based index of the largest entry; the smallest index among equal maxima."""
    p = col(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def case_name(case_id: str | Column = "case_id") -> Column:
    """Case identifier as used in file names: ``lcoct_`` + 12-digit id."""
    return F.concat(F.lit("lcoct_"), F.lpad(col(case_id).cast("string"), 12, "0"))


def pack_zyx(z: str | Column = "z", y: str | Column = "y", x: str | Column = "x") -> Column:
    """Pack (z, y, x) into one BIGINT that sorts like the tuple."""
    return (col(z).cast("bigint") * F.lit(1 << (2 * PACK_BITS))
            + col(y).cast("bigint") * F.lit(1 << PACK_BITS)
            + col(x).cast("bigint"))


def int_map(mapping: Mapping[int, int]) -> Column:
    """Literal MAP<INT, INT> from a Python dict (a bounded parameter)."""
    if not mapping:
        return F.create_map().cast("map<int,int>")
    parts: list[Column] = []
    for k, v in sorted(mapping.items()):
        parts += [F.lit(int(k)), F.lit(int(v))]
    return F.create_map(*parts)


def int_array(values: Iterable[int]) -> Column:
    vals = [int(v) for v in values]
    if not vals:
        return F.array().cast("array<int>")
    return F.array(*[F.lit(v) for v in vals])


def seeded_hash(seed: int | str, *cols: str | Column) -> Column:
    """Deterministic 64-bit ordering key from a seed and key columns."""
    return F.xxhash64(F.lit(str(seed)), *[col(c) for c in cols])


def seeded_md5(seed: int | str, key: str | Column) -> Column:
    """``md5(seed || '|' || key)``: an ordering that SQL engines reproduce exactly."""
    return F.md5(F.concat(F.lit(f"{seed}|"), col(key).cast("string")))


def uniform01(seed: int | str, *cols: str | Column) -> Column:
    """Deterministic pseudo-uniform number in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(str(seed)), *[col(c) for c in cols])
    # 53 random bits -> double in [0, 1)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0."""
    return num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))


def softmax(logits: str | Column) -> Column:
    """Softmax over the heads of an ARRAY<DOUBLE>, shifted by its maximum so
    large logits do not overflow."""
    v = col(logits)
    mx = F.array_max(v)
    ex = F.transform(v, lambda x: F.exp(x - mx))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def sigmoid(logits: str | Column) -> Column:
    """Element-wise logistic function (independent, overlapping regions)."""
    return F.transform(col(logits), lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-x)))


def region_key(members: str | Column) -> Column:
    """ARRAY<INT> of region members -> text key '(1, 2)' (a plain label: '1')."""
    m = col(members)
    inner = F.array_join(F.transform(m, lambda v: v.cast("string")), ", ")
    return F.when(F.size(m) == 1, inner).otherwise(F.concat(F.lit("("), inner, F.lit(")")))


def region_members(key: str | Column) -> Column:
    """Text key '(1, 2)' or '1' -> ARRAY<INT> of members."""
    return F.transform(F.regexp_extract_all(col(key), F.lit(r"(-?\d+)"), 1), lambda v: v.cast("int"))
