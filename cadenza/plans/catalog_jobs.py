"""Catalog jobs: shape and lookups, the popularity ranking, the fallback pool and starter ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.functions.hashing import DEFAULT_SEED, TWO_POW_32, hash_sql
from cadenza.operators import bootstrap
from cadenza.operators import catalog as cat
from cadenza.operators import serving
from cadenza.plans import common
from cadenza.sources.tables import read_table

# First row (lowest src_pos) of each catalog ID.
FIRST_ROWS_CTE = """
WITH first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS r FROM track_catalog) WHERE r = 1
)
"""

# Every catalog row ranked by popularity (NULL last), then id, then src_pos.
RANKING_CTE = """
WITH ranking AS (
  SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, id, src_pos) AS rank, id AS track_id
  FROM track_catalog
)
"""


def catalog_shape(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_shape(common.catalog(spark, root))


CATALOG_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE track_catalog)) AS INTEGER) AS n_columns FROM track_catalog
"""


def first_row_popularity(spark: SparkSession, root: str) -> DataFrame:
    return cat.first_row_popularity(common.catalog(spark, root))


FIRST_ROW_POPULARITY_SQL = FIRST_ROWS_CTE + "SELECT id AS track_id, popularity FROM first_rows"


def catalog_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return cat.duplicate_ids(common.catalog(spark, root))


CATALOG_DUPLICATE_IDS_SQL = FIRST_ROWS_CTE + """
SELECT c.id AS track_id, count(*) AS n_rows, min(c.src_pos) AS first_src_pos, any_value(f.popularity) AS first_popularity
FROM track_catalog c JOIN first_rows f ON f.id = c.id GROUP BY c.id HAVING count(*) >= 2
"""


def ingest_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalog normalized to its published fields, published as a snapshot."""
    return common.published(spark, cat.normalize_catalog(common.catalog(spark, root)), "ingest_catalog", "catalog", out)


def catalog_csv_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The catalog delivery's CSV files as one catalog with records numbered in file order, published as a snapshot.

    A file without ``id``, ``name`` or ``artists`` ends the job before anything is published.
    """
    return common.published(spark, common.delivered_catalog(spark, root), "catalog_csv_ingest", "catalog", out)


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracks that the catalog delivery would add, remove or change, and how many preference lists name them."""
    old = common.catalog(spark, root).withColumnRenamed("artists", "artist")
    return cat.catalog_changes(old, common.delivered_catalog(spark, root), common.prefs(spark, root))


INGEST_CATALOG_SQL = "SELECT src_pos, id, name, artists AS artist, album, genre FROM track_catalog"


def publish_popularity_ranking(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The popularity ranking of all catalog rows, published as a snapshot."""
    return common.published(spark, common.ranking(spark, root), "publish_popularity_ranking", "ranking", out)


PUBLISH_POPULARITY_RANKING_SQL = RANKING_CTE + "SELECT rank, track_id FROM ranking"


def fallback_pool(spark: SparkSession, root: str, published: bool = True) -> DataFrame:
    return common.pool(spark, root, published)


FALLBACK_POOL_SQL = PUBLISH_POPULARITY_RANKING_SQL


def popular_tracks(spark: SparkSession, root: str, k: int = 10, published: bool = True) -> DataFrame:
    return cat.popular_tracks(common.pool(spark, root, published), k)


POPULAR_TRACKS_SQL = RANKING_CTE + "SELECT rank, track_id FROM ranking WHERE rank <= 10"


def fallback_picks(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, published: bool = True) -> DataFrame:
    return serving.fallback_picks(common.requests(spark, root), common.pool(spark, root, published), seed)


FALLBACK_PICKS_SQL = RANKING_CTE + f"""
, reqs AS (SELECT DISTINCT seq, user_id FROM rec_requests),
n AS (SELECT count(*) AS n FROM ranking)
SELECT seq, user_id, r.track_id AS pick
FROM reqs LEFT JOIN ranking r ON r.rank = {hash_sql(DEFAULT_SEED, serving.REQUEST_PICK, 'user_id', 'seq')} % (SELECT n FROM n) + 1
"""


def track_rating_prior(spark: SparkSession, root: str) -> DataFrame:
    return cat.rating_prior(common.catalog(spark, root))


TRACK_RATING_PRIOR_SQL = FIRST_ROWS_CTE + """
SELECT c.src_pos, c.id AS track_id, CASE WHEN f.popularity IS NOT NULL THEN least(f.popularity / 20.0, 3.0) END AS bias
FROM track_catalog c JOIN first_rows f ON f.id = c.id
"""


def sample_tracks(spark: SparkSession, root: str, lo: int = 5, hi: int = 15, seed: int = DEFAULT_SEED) -> DataFrame:
    return bootstrap.sample_catalog_rows(read_table(spark, root, "listeners"), common.catalog(spark, root), lo, hi, seed)


# Floyd's algorithm per listener as a recursive query: for j from n-k to n-1,
# t = hash(j) mod (j+1), take t unless already taken, else j.
SAMPLED_ROWS_CTE = f"""
WITH RECURSIVE sizes AS (SELECT count(*) AS n FROM track_catalog),
positions AS (SELECT src_pos, id, row_number() OVER (ORDER BY src_pos) - 1 AS pos FROM track_catalog),
users AS (
  SELECT user_id, least(5 + {hash_sql(DEFAULT_SEED, 'sample_size', 'user_id')} % 11, (SELECT n FROM sizes)) AS k
  FROM listeners
),
floyd(user_id, j, picked) AS (
  SELECT user_id, (SELECT n FROM sizes) - k, CAST([] AS BIGINT[]) FROM users WHERE k > 0
  UNION ALL
  SELECT user_id, j + 1,
         CASE WHEN list_contains(picked, {hash_sql(DEFAULT_SEED, 'sample_pick', 'user_id', 'j')} % (j + 1))
              THEN list_append(picked, j)
              ELSE list_append(picked, {hash_sql(DEFAULT_SEED, 'sample_pick', 'user_id', 'j')} % (j + 1)) END
  FROM floyd WHERE j < (SELECT n FROM sizes)
),
draws AS (
  SELECT f.user_id, p.src_pos, p.id AS track_id
  FROM (SELECT user_id, unnest(picked) AS pos FROM floyd WHERE j = (SELECT n FROM sizes)) f
  JOIN positions p ON p.pos = f.pos
)
"""
SAMPLE_TRACKS_SQL = SAMPLED_ROWS_CTE + "SELECT user_id, src_pos, track_id FROM draws"


def bootstrap_ratings(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return bootstrap.bootstrap_ratings(read_table(spark, root, "listeners"), common.catalog(spark, root), seed=seed)


BOOTSTRAP_RATINGS_SQL = SAMPLED_ROWS_CTE.replace("WITH RECURSIVE", "WITH RECURSIVE first_pop AS (SELECT id, popularity FROM (SELECT id, popularity, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS r FROM track_catalog) WHERE r = 1),", 1) + f"""
SELECT d.user_id, d.track_id,
       CAST(least(2.0 * (({hash_sql(DEFAULT_SEED, 'rating_noise', 'd.user_id', 'd.src_pos')} % {TWO_POW_32}) / {float(TWO_POW_32)})
                  + least(f.popularity / 20.0, 3.0), 5.0) AS FLOAT) AS rating
FROM draws d JOIN first_pop f ON f.id = d.track_id WHERE f.popularity IS NOT NULL AND NOT isnan(f.popularity)
"""
