"""Segment analysis jobs over the clean brands and a stored segmentation.

The labelled table is the clean brands joined to the segment labels by
``brand_id``; a brand without a label, or a label without a clean brand, is
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsynth import spec
from tabsynth.operators import clustering, prepare, segments
from tabsynth.session import scratch_path
from tabsynth.sources.brand_export import CLEAN_BRANDS_SQL, load_brand_features
from tabsynth.sources.csv_files import read_csv, write_csv
from tabsynth.sources.tables import read_table

CLEAN = f"WITH clean AS ({CLEAN_BRANDS_SQL})"
LAB = f"{CLEAN}, lab AS (SELECT c.*, s.run_name, s.cluster FROM clean c JOIN brand_segments s USING (brand_id))"
PROFILE_FEATURES = ["revenues", "customer_loyalty_index", "women_board_percent"]
DENSITY_RUN = "dbscan_eps2.5"


def labelled_brands(spark: SparkSession, root: str) -> DataFrame:
    """Clean brands with their stored ``run_name`` and ``cluster``."""
    # Both tables have a row for each brand, too many to send one of them to every task.
    labels = read_table(spark, root, "brand_segments").hint("merge")
    return load_brand_features(spark, root).join(labels, on=spec.ID_COL, how="inner")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per run and cluster among labelled clean brands, with the share of the run."""
    return segments.cluster_sizes(labelled_brands(spark, root))


CLUSTER_SIZES_SQL = f"""{LAB}
SELECT run_name, cluster, count(*)::BIGINT AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY run_name) AS share
FROM lab GROUP BY run_name, cluster"""


def segment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels CL-01, CL-02... (NOISE for -1) of every stored cluster, with size and share."""
    return segments.segment_labels(read_table(spark, root, "brand_segments"))


SEGMENT_LABELS_SQL = """
SELECT run_name, cluster, CASE WHEN cluster = -1 THEN 'NOISE' ELSE printf('CL-%02d', cluster + 1) END AS label,
  count(*)::BIGINT AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY run_name) AS share
FROM brand_segments GROUP BY run_name, cluster"""


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, share, feature statistics and common flags of each stored cluster."""
    return segments.segment_profile(labelled_brands(spark, root), PROFILE_FEATURES, spec.FLAG_COLS)


def _segment_profile_sql() -> str:
    flags = " + ".join(f"(CASE WHEN avg({f}) > 0.3 THEN 1 ELSE 0 END)" for f in spec.FLAG_COLS)
    stats = " UNION ALL ".join(
        f"SELECT run_name, cluster, '{c}' AS column_name, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, "
        f"stddev_samp({c}) AS std FROM lab GROUP BY run_name, cluster"
        for c in PROFILE_FEATURES
    )
    return f"""{LAB},
base AS (SELECT run_name, cluster, count(*) AS n_rows, ({flags})::INTEGER AS nf FROM lab GROUP BY run_name, cluster),
st AS ({stats})
SELECT b.run_name, b.cluster, st.column_name, b.n_rows::BIGINT AS n_rows,
  b.n_rows / sum(b.n_rows) OVER (PARTITION BY b.run_name, st.column_name) AS share, st.mean, st.median, st.std,
  b.nf AS n_flags_over_30
FROM base b JOIN st USING (run_name, cluster)"""


SEGMENT_PROFILE_SQL = _segment_profile_sql()


def noise_vs_core(spark: SparkSession, root: str) -> DataFrame:
    """Density-noise brands against clustered brands, with the top noise industries."""
    return segments.noise_vs_core(labelled_brands(spark, root), DENSITY_RUN, "industry_name")


NOISE_VS_CORE_SQL = f"""{LAB},
r AS (SELECT *, CASE WHEN cluster = -1 THEN 'noise' ELSE 'core' END AS grp FROM lab WHERE run_name = '{DENSITY_RUN}'),
t AS (SELECT grp, industry_name, count(*) AS n FROM r WHERE industry_name IS NOT NULL GROUP BY 1, 2),
tr AS (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY n DESC, industry_name COLLATE "C") AS rk FROM t),
tops AS (SELECT grp, string_agg(industry_name, '; ' ORDER BY rk) AS top_industries FROM tr WHERE rk <= 5 GROUP BY grp)
SELECT grp, count(*)::BIGINT AS n_rows, count(*) / sum(count(*)) OVER () AS share, avg(revenues) AS mean_revenues,
  avg(customer_loyalty_index) AS mean_loyalty, any_value(top_industries) AS top_industries
FROM r LEFT JOIN tops USING (grp) GROUP BY grp"""


def binned_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each cluster's brands in ten equal revenue bins from 0 to the maximum."""
    return segments.binned_crosstab(labelled_brands(spark, root), "revenues", 10)


BINNED_CROSSTAB_SQL = f"""{LAB},
r AS (SELECT * FROM lab WHERE revenues IS NOT NULL AND revenues >= 0),
m AS (SELECT max(revenues) AS mx FROM r),
b AS (SELECT r.run_name, r.cluster, m.mx,
        CASE WHEN m.mx <= 0 THEN 1 ELSE least(greatest(ceil(r.revenues / (m.mx / 10)), 1), 10) END::INTEGER AS bin FROM r, m)
SELECT run_name, cluster, bin, (bin - 1) * mx / 10 AS lower, bin * mx / 10 AS upper, count(*)::BIGINT AS n_rows,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_name, cluster) AS pct
FROM b GROUP BY run_name, cluster, bin, mx"""


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """High, medium and low environmental risk concentration per cluster, with statistics."""
    scored = prepare.composite_features(labelled_brands(spark, root))
    return segments.risk_bands(scored, "env_risk_concentration")


RISK_BANDS_SQL = f"""{LAB},
s AS (SELECT run_name, cluster, (SELECT avg(v) FROM (VALUES (deforestation_risk), (chemical_pollution_risk),
        (labor_exploitation_risk)) t(v)) AS sc FROM lab)
SELECT run_name, cluster,
  100.0 * count(*) FILTER (WHERE sc > 0.7) / count(*) AS pct_high,
  100.0 * count(*) FILTER (WHERE sc >= 0.3 AND sc <= 0.7) / count(*) AS pct_medium,
  100.0 * count(*) FILTER (WHERE sc IS NULL OR sc < 0.3) / count(*) AS pct_low,
  avg(sc) AS mean, stddev_samp(sc) AS std, min(sc) AS min, max(sc) AS max
FROM s GROUP BY run_name, cluster"""


def top_values_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent industries and countries of each cluster, with their share."""
    return segments.top_values_per_segment(labelled_brands(spark, root), ["industry_name", "country_of_origin"], 3)


TOP_VALUES_PER_SEGMENT_SQL = f"""{LAB},
n AS (SELECT run_name, cluster, count(*) AS n FROM lab GROUP BY 1, 2),
v AS (SELECT run_name, cluster, 'industry_name' AS column_name, industry_name AS value FROM lab
      UNION ALL SELECT run_name, cluster, 'country_of_origin', country_of_origin FROM lab),
c AS (SELECT run_name, cluster, column_name, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_name, cluster, column_name ORDER BY cnt DESC, value COLLATE "C") AS rk FROM c)
SELECT r.run_name, r.cluster, column_name, rk::INTEGER AS rank, value, cnt::BIGINT AS count, cnt / n.n AS share
FROM r JOIN n USING (run_name, cluster) WHERE rk <= 3"""


def top_rows_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """The five brands of highest revenues in each cluster."""
    return segments.top_rows_per_segment(
        labelled_brands(spark, root), "revenues", spec.ID_COL, ["brand_name", spec.GROUP_COL], 5
    )


TOP_ROWS_PER_SEGMENT_SQL = f"""{LAB}
SELECT run_name, cluster, rk::INTEGER AS rank, brand_id, brand_name, company_name, revenues FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name, cluster ORDER BY revenues DESC, brand_id) AS rk
  FROM lab WHERE revenues IS NOT NULL) WHERE rk <= 5"""


def category_spread(spark: SparkSession, root: str) -> DataFrame:
    """How the five largest industries of each run divide among its clusters."""
    return segments.category_spread(labelled_brands(spark, root), "industry_name", 5)


CATEGORY_SPREAD_SQL = f"""{LAB},
t AS (SELECT run_name, industry_name FROM (
        SELECT run_name, industry_name, row_number() OVER (PARTITION BY run_name ORDER BY count(*) DESC, industry_name COLLATE "C") AS rk
        FROM lab WHERE industry_name IS NOT NULL GROUP BY 1, 2) WHERE rk <= 5)
SELECT run_name, industry_name, cluster, count(*)::BIGINT AS n_rows,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_name, industry_name) AS pct
FROM lab JOIN t USING (run_name, industry_name) GROUP BY run_name, industry_name, cluster"""


def extreme_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten brands of highest and the ten of lowest market positioning score."""
    scored = prepare.composite_features(load_brand_features(spark, root))
    return segments.extreme_rows(scored, "market_positioning", spec.ID_COL, [spec.GROUP_COL], 10)


EXTREME_ROWS_SQL = f"""{CLEAN},
s AS (SELECT brand_id, company_name,
        CASE WHEN market_cap_billion_usd > -1 THEN 0.5 * ln(1 + market_cap_billion_usd) + 0.3 * customer_loyalty_index
             + 0.2 * positive_innovation_risk END AS score FROM clean)
SELECT 'top' AS "end", rk::INTEGER AS rank, brand_id, company_name, score FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, brand_id) AS rk FROM s WHERE score IS NOT NULL) WHERE rk <= 10
UNION ALL
SELECT 'bottom', rk::INTEGER, brand_id, company_name, score FROM (
  SELECT *, row_number() OVER (ORDER BY score ASC, brand_id) AS rk FROM s WHERE score IS NOT NULL) WHERE rk <= 10"""


def standardized_brands(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Clean brands with the eleven doubles standardised over all clean brands."""
    clean = load_brand_features(spark, root)
    params = clustering.standard_params(clean, spec.DOUBLE_COLS)
    z = clustering.standardize(clean.select(spec.ID_COL, *spec.DOUBLE_COLS), params)
    feats = [f"z_{c}" for c in spec.DOUBLE_COLS]
    return z.select(spec.ID_COL, *feats), feats


def davies_bouldin(spark: SparkSession, root: str) -> DataFrame:
    """Davies-Bouldin index of each stored segmentation over standardised features."""
    points, feats = standardized_brands(spark, root)
    labels = read_table(spark, root, "brand_segments")
    return clustering.davies_bouldin(points.join(labels, spec.ID_COL, "inner"), feats)


def _davies_bouldin_sql() -> str:
    z = ", ".join(
        f"(coalesce({c}, 0) - avg(coalesce({c}, 0)) OVER ()) / coalesce(nullif(stddev_pop(coalesce({c}, 0)) OVER (), 0), 1) AS z{i}"
        for i, c in enumerate(spec.DOUBLE_COLS)
    )
    n = len(spec.DOUBLE_COLS)
    cent = ", ".join(f"avg(z{i}) AS c{i}" for i in range(n))
    dist_pc = " + ".join(f"(p.z{i} - c.c{i}) ^ 2" for i in range(n))
    dist_cc = " + ".join(f"(a.c{i} - b.c{i}) ^ 2" for i in range(n))
    return f"""{CLEAN},
z AS (SELECT brand_id, {z} FROM clean),
p AS (SELECT z.*, s.run_name, s.cluster FROM z JOIN brand_segments s USING (brand_id)),
c AS (SELECT run_name, cluster, {cent} FROM p GROUP BY 1, 2),
sp AS (SELECT p.run_name, p.cluster, avg(sqrt({dist_pc})) AS s FROM p JOIN c USING (run_name, cluster) GROUP BY 1, 2),
cc AS (SELECT c.*, sp.s FROM c JOIN sp USING (run_name, cluster)),
pr AS (SELECT a.run_name, a.cluster, max(CASE WHEN sqrt({dist_cc}) > 0 THEN (a.s + b.s) / sqrt({dist_cc}) ELSE 0 END) AS w
       FROM cc a JOIN cc b ON a.run_name = b.run_name AND a.cluster <> b.cluster GROUP BY 1, 2),
k AS (SELECT run_name, count(*) AS k FROM c GROUP BY 1)
SELECT k.run_name, CASE WHEN k.k >= 2 THEN (SELECT avg(w) FROM pr WHERE pr.run_name = k.run_name) END AS davies_bouldin FROM k"""


DAVIES_BOULDIN_SQL = _davies_bouldin_sql()


EXPORT_SCHEMA = (
    "brand_id bigint, brand_name string, company_name string, industry_name string, run_name string, cluster int, segment_label string, "
    "scope12_total double, revenues double, country_of_origin string, electric_vehicles_percent int"
)


def segment_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every clean brand with its segment and main figures as CSV for spreadsheets, and read it back.

    Brands without a segment are kept, with null in the segment's columns.
    """
    out_dir = out_dir or scratch_path(spark, "segment-export")
    schema = StructType.fromDDL(EXPORT_SCHEMA)
    label = F.when(F.col("cluster") == -1, "NOISE").otherwise(F.format_string("CL-%02d", F.col("cluster") + 1))
    runs = read_table(spark, root, "brand_segments").distinct().withColumn("segment_label", label)
    write_csv(load_brand_features(spark, root).join(runs, spec.ID_COL, "left").select(schema.names), out_dir)
    return read_csv(spark, out_dir, schema)
