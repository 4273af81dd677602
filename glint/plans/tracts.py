"""Census-tract records and matrix-pair scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glint.operators import profile
from glint.operators import tracts as TR
from glint.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.parse_tract_records(read_table(spark, data_dir, "housing_lines"))


def parse_tract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per tract from the wrapped text files."""
    return records(spark, data_dir)


def above_median_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by the gap between mean values above and below the median home value."""
    return TR.median_split_gaps(records(spark, data_dir))


def shared_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of RM, LSTAT and CRIM in the two median groups over 20 shared bins."""
    flagged = TR.with_median_flag(records(spark, data_dir))
    return profile.shared_histogram(flagged, ["RM", "LSTAT", "CRIM"], "above", [True, False], bins=20)


def matrix_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold score of every matrix pair; mismatched shapes are reported, not scored."""
    return TR.matrix_scores(read_table(spark, data_dir, "matrix_cells"))


MATRIX_SCORE_SQL = """
WITH shapes AS (
  SELECT pair_id, count(DISTINCT i) AS r, count(DISTINCT j) AS c, matrix FROM matrix_cells GROUP BY pair_id, matrix),
same AS (
  SELECT pair_id, count(DISTINCT r) = 1 AND count(DISTINCT c) = 1 AND count(*) = 2 AS same FROM shapes GROUP BY pair_id),
c AS (
  SELECT a.pair_id, a.i, CASE WHEN a.value > 5 THEN abs(a.value - b.value) ELSE 1.0 END AS c
  FROM matrix_cells a JOIN matrix_cells b ON a.pair_id = b.pair_id AND a.i = b.i AND a.j = b.j
  WHERE a.matrix = 'a' AND b.matrix = 'b'),
num AS (SELECT pair_id, sum(m) AS num FROM (SELECT pair_id, i, avg(c) AS m FROM c GROUP BY pair_id, i) GROUP BY pair_id),
den AS (SELECT pair_id, sum(value) AS den FROM matrix_cells WHERE matrix = 'b' GROUP BY pair_id)
SELECT s.pair_id, CASE WHEN s.same AND den.den <> 0 THEN 100.0 * num.num / den.den END AS score,
       CASE WHEN NOT s.same THEN 'shape mismatch' END AS error
FROM same s LEFT JOIN num USING (pair_id) LEFT JOIN den USING (pair_id)
"""


PARSE_TRACT_RECORDS_SQL = """
WITH l AS (SELECT file_name, line_no, string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS nums
           FROM housing_lines WHERE line_no > 22),
v AS (SELECT file_name, line_no, unnest(nums) AS v, generate_subscripts(nums, 1) AS pos FROM l),
i AS (SELECT file_name, TRY_CAST(v AS DOUBLE) AS v,
             row_number() OVER (PARTITION BY file_name ORDER BY line_no, pos) - 1 AS idx FROM v WHERE v <> '')
SELECT file_name, CAST(idx // 14 + 1 AS INTEGER) AS record_no,
""" + ",\n".join(f"       max(CASE WHEN idx % 14 = {k} THEN v END) AS {name}" for k, name in enumerate(TR.TRACT_FIELDS)) + """
FROM i GROUP BY file_name, idx // 14
"""

ABOVE_MEDIAN_GAPS_SQL = f"""
WITH r AS ({PARSE_TRACT_RECORDS_SQL}), m AS (SELECT median(MEDV) AS med FROM r),
g AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}) FILTER (WHERE MEDV > (SELECT med FROM m)) AS mean_above, "
    f"avg({c}) FILTER (WHERE NOT MEDV > (SELECT med FROM m)) AS mean_below FROM r" for c in TR.TRACT_FIELDS) + """)
SELECT column_name, mean_above, mean_below, abs(mean_above - mean_below) AS gap,
       CAST(row_number() OVER (ORDER BY abs(mean_above - mean_below) DESC, column_name) AS INTEGER) AS rank
FROM g
"""
