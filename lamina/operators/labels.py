"""Label maps: RGB conversion, remapping, one-hot and region encodings, and
checks of label descriptors.

A label descriptor is a few rows per dataset (name, label or members,
class_order).  Operators that need it read it once as a small literal (it is a
parameter of the job, bounded in size, and checked to be so) and then work on
the pixel tables with plain projections and explodes: no join against the
descriptor, no cross join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lamina.functions.columns import argmax_index, int_array, int_map, mask_label

MAX_DESCRIPTOR_ROWS = 10_000


@dataclass(frozen=True)
class LabelDescriptor:
    """Labels of one dataset: plain labels by name, regions by name, the ignore label."""

    dataset: str
    labels: dict[str, int] = field(default_factory=dict)
    regions: dict[str, tuple[int, ...]] = field(default_factory=dict)
    class_order: dict[str, int] = field(default_factory=dict)
    ignore: int | None = None

    @property
    def plain_labels(self) -> list[int]:
        """Sorted plain labels without the ignore label."""
        return sorted(set(self.labels.values()))

    @property
    def foreground(self) -> list[int]:
        return [v for v in self.plain_labels if v != 0]

    @property
    def allowed(self) -> list[int]:
        vals = set(self.plain_labels)
        for members in self.regions.values():
            vals.update(members)
        if self.ignore is not None:
            vals.add(self.ignore)
        return sorted(vals)

    def ordered_regions(self) -> list[tuple[str, tuple[int, ...], int]]:
        """Non-background rows that carry a class order, ascending:
        (name, members, class_order).  A plain row counts as the region {label}."""
        out = []
        for name, order in self.class_order.items():
            if name == "background":
                continue
            members = self.regions.get(name)
            if members is None and name in self.labels:
                members = (self.labels[name],)
            if members is not None:
                out.append((name, tuple(members), int(order)))
        return sorted(out, key=lambda t: (t[2], t[0]))


def load_descriptor(label_dict: DataFrame, dataset: str) -> LabelDescriptor:
    """Read the descriptor of one dataset (a bounded parameter table)."""
    rows = (label_dict.where(F.col("dataset") == dataset)
            .select("name", "label", "members", "class_order")
            .limit(MAX_DESCRIPTOR_ROWS + 1).collect())
    if len(rows) > MAX_DESCRIPTOR_ROWS:
        raise ValueError(f"label descriptor of {dataset} is too large")
    labels: dict[str, int] = {}
    regions: dict[str, tuple[int, ...]] = {}
    order: dict[str, int] = {}
    ignore = None
    for r in rows:
        if r["name"] == "ignore":
            ignore = r["label"]
            continue
        if r["members"] is not None:
            regions[r["name"]] = tuple(int(m) for m in r["members"])
        elif r["label"] is not None:
            labels[r["name"]] = int(r["label"])
        if r["class_order"] is not None:
            order[r["name"]] = int(r["class_order"])
    return LabelDescriptor(dataset, labels, regions, order, ignore)


# ---------------------------------------------------------------------------
# pixel-level label operators


def rgb_to_label(mask_pixels: DataFrame) -> DataFrame:
    """RGB mask rows -> (case_id, z, y, x, label), later channel winning."""
    return mask_pixels.select("case_id", "z", "y", "x", mask_label().alias("label"))


def label_remap(pixels: DataFrame, mapping: Mapping[int, int], label_col: str = "label") -> DataFrame:
    """Rewrite labels through ``mapping``; labels not in it become background."""
    m = int_map(mapping)
    return pixels.withColumn(label_col, F.coalesce(F.try_element_at(m, F.col(label_col)), F.lit(0)))


class RemapResult(NamedTuple):
    result: DataFrame
    rejects: DataFrame


def label_remap_strict(pixels: DataFrame, mapping: Mapping[int, int],
                       group_cols: Sequence[str] = ("case_id",)) -> RemapResult:
    """Rewrite labels by a closed map.  A case holding any label the map does
    not know is rejected whole and listed with its unmapped labels."""
    known = int_array(mapping.keys())
    group_cols = list(group_cols)
    bad = (pixels.where(~F.array_contains(known, F.col("label")))
           .groupBy(*group_cols)
           .agg(F.array_sort(F.collect_set("label")).alias("unmapped_labels")))
    kept = pixels.join(bad.select(*group_cols), group_cols, "left_anti")
    m = int_map(mapping)
    return RemapResult(kept.withColumn("label", F.try_element_at(m, F.col("label"))), bad)


def label_remap_identity(pixels: DataFrame, mapping: Mapping[int, int], inverse: bool = False) -> DataFrame:
    """Rewrite only the listed labels, keeping all others.  With ``inverse``
    the map is read new -> old and must be one-to-one."""
    if inverse:
        if len(set(mapping.values())) != len(mapping):
            raise ValueError("the inverse of a label map needs a one-to-one map")
        mapping = {v: k for k, v in mapping.items()}
    m = int_map(mapping)
    return pixels.withColumn("label", F.coalesce(F.try_element_at(m, F.col("label")), F.col("label")))


def split_binary_masks(pixels: DataFrame, descriptor: LabelDescriptor) -> DataFrame:
    """One binary mask per plain foreground class, named by the descriptor."""
    classes = sorted((v, k) for k, v in descriptor.labels.items() if k != "background" and v != 0)
    entries = F.array(*[F.struct(F.lit(name).alias("class_name"), F.lit(v).alias("class_label"))
                        for v, name in classes])
    return (pixels.select("case_id", "z", "y", "x", "label", F.explode(entries).alias("c"))
            .select("case_id", "z", "y", "x", F.col("c.class_name").alias("class_name"),
                    (F.col("label") == F.col("c.class_label")).cast("int").alias("value")))


def merge_binary_masks(masks: DataFrame) -> DataFrame:
    """One binary mask per class name -> one label map.  Class ids follow the
    sorted class names (first name = 1); where masks overlap the later class
    wins.  Pixels covered by no mask are background.

    ``masks``: (case_id, z, y, x, class_name, value) with value 0/1."""
    ids = F.dense_rank().over(Window.orderBy("class_name"))
    names = masks.select("class_name").distinct().withColumn("class_id", ids.cast("int"))
    # one row per class name: a handful of rows, safe to broadcast
    return (masks.join(F.broadcast(names), "class_name")
            .groupBy("case_id", "z", "y", "x")
            .agg(F.max(F.when(F.col("value") > 0, F.col("class_id")).otherwise(F.lit(0))).alias("label")))


def one_hot(labels: DataFrame, descriptor: LabelDescriptor) -> DataFrame:
    """Indicator array over the descriptor's plain labels (ascending, ignore excluded)."""
    lab = int_array(descriptor.plain_labels)
    return labels.select("case_id", "z", "y", "x",
                         F.transform(lab, lambda l: (F.col("label") == l).cast("int")).alias("onehot"))


def region_expand(labels: DataFrame, descriptor: LabelDescriptor) -> DataFrame:
    """One row per (pixel, non-background descriptor row) with membership."""
    rows = []
    for name, members in sorted(descriptor.regions.items()):
        rows.append((name, members))
    for name, lab in sorted(descriptor.labels.items()):
        if name != "background":
            rows.append((name, (lab,)))
    entries = F.array(*[F.struct(F.lit(n).alias("region"), int_array(m).alias("members")) for n, m in rows])
    return (labels.select("case_id", "z", "y", "x", "label", F.explode(entries).alias("r"))
            .select("case_id", "z", "y", "x", F.col("r.region").alias("region"),
                    F.array_contains(F.col("r.members"), F.col("label")).alias("in_region")))


def argmax_label(pred_pixels: DataFrame) -> DataFrame:
    """Saved probabilities -> label, lowest head winning ties; rows without probs are left out."""
    return (pred_pixels.where(F.col("probs").isNotNull())
            .select("run_id", "case_id", "z", "y", "x", argmax_index("probs").alias("label")))


def region_threshold_label(pred_pixels: DataFrame, descriptor: LabelDescriptor,
                           threshold: float = 0.5) -> DataFrame:
    """Per-region probabilities -> label.  Head k (1-based) is the k-th region
    in class order; regions are applied in that order, a later one winning."""
    regions = descriptor.ordered_regions()
    label = F.lit(0)
    for k, (_name, _members, order) in enumerate(regions, start=1):
        label = F.when(F.element_at("probs", k + 1) > threshold, F.lit(order)).otherwise(label)
    return (pred_pixels.where(F.col("probs").isNotNull())
            .select("run_id", "case_id", "z", "y", "x", label.cast("int").alias("label")))


def label_inventory(labels: DataFrame, descriptor: LabelDescriptor) -> DataFrame:
    """Sorted distinct labels per case and those the descriptor does not allow."""
    allowed = int_array(descriptor.allowed)
    # distinct (case, label) first: map-side combine keeps the shuffle tiny
    per_case = (labels.select("case_id", "label").distinct()
                .groupBy("case_id").agg(F.array_sort(F.collect_list("label")).alias("labels")))
    return per_case.select("case_id", "labels", F.array_except("labels", allowed).alias("unexpected"))


# ---------------------------------------------------------------------------
# descriptor checks (label_dict is a small metadata table)


def _is_background() -> Column:
    """A descriptor row for label 0, or with 0 as its only member."""
    only_zero = (F.size("members") > 0) & F.forall("members", lambda v: v == 0)
    return F.coalesce(F.when(F.col("members").isNotNull(), only_zero).otherwise(F.col("label") == 0), F.lit(False))


def label_dict_check(label_dict: DataFrame) -> DataFrame:
    """One row per dataset with the framework's descriptor rules."""
    d = label_dict
    is_bg = F.col("name") == "background"
    is_ignore = F.col("name") == "ignore"
    plain = F.col("members").isNull() & F.col("label").isNotNull()
    per_ds = d.groupBy("dataset").agg(
        F.max(F.when(is_bg & (F.col("label") == 0) & F.col("members").isNull(), 1).otherwise(0)).alias("bg"),
        F.max(F.when(is_ignore, 1).otherwise(0)).alias("has_ignore"),
        F.max(F.when(is_ignore, F.col("label"))).alias("ignore_label"),
        F.max(F.when(~is_ignore & plain, F.col("label"))).alias("max_plain"),
        F.max(F.when(~is_ignore, F.array_max("members"))).alias("max_member"),
        F.sum(F.when(F.col("members").isNotNull(), 1).otherwise(0)).alias("n_region_rows"),
        F.sum(F.when(F.col("members").isNotNull() & F.col("class_order").isNull(), 1).otherwise(0))
        .alias("n_regions_unordered"),
        F.count(F.col("class_order")).alias("n_order"),
        F.sum(F.when(~_is_background() & ~is_ignore, 1).otherwise(0)).alias("n_non_bg"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(
            ~is_ignore, F.filter(F.when(F.col("members").isNotNull(), F.col("members"))
                                 .otherwise(F.array(F.col("label"))), lambda v: v.isNotNull())))))).alias("all_labels"),
    )
    largest_other = F.greatest(F.col("max_plain"), F.col("max_member"))
    ignore_ok = (F.col("has_ignore") == 0) | (
        F.col("ignore_label").isNotNull() & (F.col("ignore_label") == largest_other + 1))
    regions_ordered = (F.col("n_region_rows") == 0) | (
        (F.col("n_regions_unordered") == 0) & (F.col("n_order") == F.col("n_non_bg")))
    # the framework checks consecutiveness on all labels, region members included
    consecutive = F.col("all_labels") == F.sequence(F.lit(0), F.size("all_labels") - 1)
    out = per_ds.select(
        "dataset",
        (F.col("bg") == 1).alias("has_background"),
        F.coalesce(ignore_ok, F.lit(False)).alias("ignore_ok"),
        regions_ordered.alias("regions_ordered"),
        F.coalesce(consecutive & (F.size("all_labels") > 0), F.lit(False)).alias("consecutive"),
    )
    return out.withColumn("ok", F.col("has_background") & F.col("ignore_ok")
                          & F.col("regions_ordered") & F.col("consecutive"))


def label_sets(label_dict: DataFrame) -> DataFrame:
    """All labels, foreground labels, ignore label and head count per dataset."""
    not_ignore = F.col("name") != "ignore"
    values = F.when(F.col("members").isNotNull(), F.col("members")).otherwise(F.array(F.col("label")))
    per_ds = label_dict.groupBy("dataset").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(not_ignore, F.filter(values, lambda v: v.isNotNull()))))))
        .alias("all_labels"),
        F.max(F.when(~not_ignore, F.col("label"))).alias("ignore_label"),
        F.max(F.col("members").isNotNull().cast("int")).alias("any_members"),
        F.sum(F.when(not_ignore & ~_is_background()
                     & (F.col("members").isNotNull() | F.col("label").isNotNull()), 1).otherwise(0)).alias("n_rows"),
    )
    return per_ds.select(
        "dataset", "all_labels",
        F.filter("all_labels", lambda v: v != 0).alias("foreground"),
        F.col("ignore_label").cast("int").alias("ignore_label"),
        (F.col("any_members") == 1).alias("has_regions"),
        F.when(F.col("any_members") == 1, F.col("n_rows")).otherwise(F.size("all_labels")).cast("int").alias("n_heads"),
    )


def window_first(partition: Sequence[str], order: Sequence) -> Window:
    return Window.partitionBy(*partition).orderBy(*order)


# Reference SQL (DuckDB dialect) of the label jobs with their defaults.
_MASK_LABEL_SQL = "CASE WHEN b > 0 THEN 3 WHEN g > 0 THEN 2 WHEN r > 0 THEN 1 ELSE 0 END"

RGB_TO_LABEL_SQL = f"""
SELECT case_id, z, y, x, {_MASK_LABEL_SQL} AS label FROM mask_pixels
"""

ARGMAX_LABEL_SQL = """
SELECT run_id, case_id, z, y, x, CAST(list_position(probs, list_max(probs)) - 1 AS INT) AS label
FROM pred_pixels WHERE probs IS NOT NULL
"""

SKIN_ONE_HOT_SQL = f"""
WITH d AS (SELECT list_sort(list(DISTINCT label)) AS labs FROM label_dict
           WHERE dataset = 'Dataset801_Skin' AND label IS NOT NULL AND name <> 'ignore'),
     l AS (SELECT case_id, z, y, x, {_MASK_LABEL_SQL} AS label FROM mask_pixels)
SELECT case_id, z, y, x, list_transform(d.labs, lambda v: CAST(label = v AS INT)) AS onehot FROM l, d
"""

SKIN_LABEL_INVENTORY_SQL = f"""
WITH a AS (SELECT list(DISTINCT v) AS al FROM (
             SELECT label AS v FROM label_dict WHERE dataset = 'Dataset801_Skin' AND label IS NOT NULL
             UNION ALL SELECT unnest(members) FROM label_dict WHERE dataset = 'Dataset801_Skin')),
     l AS (SELECT case_id, list_sort(list(DISTINCT {_MASK_LABEL_SQL})) AS labels FROM mask_pixels GROUP BY case_id)
SELECT case_id, labels, list_filter(labels, lambda v: NOT list_contains(a.al, v)) AS unexpected FROM l, a
"""

LABEL_SETS_SQL = """
WITH d AS (SELECT DISTINCT dataset FROM label_dict),
     vals AS (SELECT dataset, label AS v FROM label_dict WHERE name <> 'ignore' AND label IS NOT NULL
              UNION ALL
              SELECT dataset, unnest(members) FROM label_dict WHERE name <> 'ignore' AND members IS NOT NULL),
     a AS (SELECT dataset, list_sort(list(DISTINCT v)) AS all_labels FROM vals GROUP BY dataset),
     g AS (SELECT dataset, MAX(label) FILTER (WHERE name = 'ignore') AS ignore_label,
                  bool_or(members IS NOT NULL) AS has_regions,
                  COUNT(*) FILTER (WHERE name NOT IN ('background', 'ignore')
                                   AND (members IS NOT NULL OR label IS NOT NULL)) AS nb
           FROM label_dict GROUP BY dataset)
SELECT d.dataset, COALESCE(a.all_labels, []) AS all_labels,
       list_filter(COALESCE(a.all_labels, []), lambda v: v <> 0) AS foreground, g.ignore_label, g.has_regions,
       CAST(CASE WHEN g.has_regions THEN g.nb ELSE len(COALESCE(a.all_labels, [])) END AS INT) AS n_heads
FROM d JOIN g USING (dataset) LEFT JOIN a USING (dataset)
"""

LABEL_DICT_CHECK_SQL = """
WITH g AS (SELECT dataset,
                  bool_or(name = 'background' AND label = 0 AND members IS NULL) AS has_background,
                  bool_or(name = 'ignore') AS has_ignore,
                  MAX(label) FILTER (WHERE name = 'ignore') AS ignore_label,
                  MAX(label) FILTER (WHERE name <> 'ignore' AND members IS NULL) AS max_plain,
                  MAX(list_max(members)) FILTER (WHERE name <> 'ignore') AS max_member,
                  COUNT(*) FILTER (WHERE members IS NOT NULL) AS n_region_rows,
                  COUNT(*) FILTER (WHERE members IS NOT NULL AND class_order IS NULL) AS n_unordered,
                  COUNT(class_order) AS n_order,
                  COUNT(*) FILTER (WHERE name NOT IN ('background', 'ignore')) AS n_non_bg
           FROM label_dict GROUP BY dataset),
     v AS (SELECT dataset, label AS v FROM label_dict WHERE name <> 'ignore' AND members IS NULL AND label IS NOT NULL
           UNION ALL
           SELECT dataset, unnest(members) FROM label_dict WHERE name <> 'ignore' AND members IS NOT NULL),
     a AS (SELECT dataset, list_sort(list(DISTINCT v)) AS labs FROM v GROUP BY dataset),
     c AS (SELECT g.dataset, g.has_background,
                  COALESCE(NOT g.has_ignore OR (g.ignore_label IS NOT NULL
                           AND g.ignore_label = GREATEST(g.max_plain, g.max_member) + 1), false) AS ignore_ok,
                  g.n_region_rows = 0 OR (g.n_unordered = 0 AND g.n_order = g.n_non_bg) AS regions_ordered,
                  COALESCE(len(a.labs) > 0 AND a.labs = list_transform(range(len(a.labs)), lambda i: CAST(i AS INT)), false)
                    AS consecutive
           FROM g LEFT JOIN a USING (dataset))
SELECT *, has_background AND ignore_ok AND regions_ordered AND consecutive AS ok FROM c
"""

REGION_THRESHOLD_SQL = """
WITH o AS (SELECT list(class_order ORDER BY class_order) AS ords FROM label_dict
           WHERE dataset = 'Dataset802_SkinRegions' AND class_order IS NOT NULL AND name <> 'background')
SELECT run_id, case_id, z, y, x,
       CAST(COALESCE(list_max(list_transform(range(len(ords)),
                                             lambda i: CASE WHEN probs[i + 2] > 0.5 THEN ords[i + 1] END)), 0) AS INT)
         AS label
FROM pred_pixels, o WHERE probs IS NOT NULL
"""
