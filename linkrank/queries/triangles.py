"""Triangle counting, clustering coefficient and k-truss queries on the follower graph."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import triangle_counts
from linkrank.operators import cohesion, triangle_estimate, triangles
from linkrank.plans.checkpoints import new_work_dir
from linkrank.queries import sql
from linkrank.queries.staging import stage_source_files
from linkrank.sources.tables import read_network, read_table, write_table

_CYCLES_CTE = """
cycles AS (
    SELECT a.src AS x, b.src AS y, c.src AS z
    FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst AND c.dst = a.src
    WHERE a.src < b.src AND a.src < c.src
)"""

# Orient each edge from its lower-degree to its higher-degree endpoint to avoid join skew on hubs.
_UNDIRECTED_EDGES_CTE = """
contacts AS (
    SELECT a, b, count(*) OVER (PARTITION BY a) AS degree, count(*) OVER (PARTITION BY b) AS other
    FROM (
        SELECT DISTINCT unnest([src, dst]) AS a, unnest([dst, src]) AS b
        FROM follows WHERE src <> dst
    )
),
ties AS MATERIALIZED (SELECT a, b FROM contacts WHERE (degree, a) < (other, b))"""

_TRIADS_CTE = f"""{_UNDIRECTED_EDGES_CTE},
paths AS MATERIALIZED (
    SELECT xy.a AS x, yz.a AS y, yz.b AS z FROM ties xy JOIN ties yz ON yz.a = xy.b
),
trios AS MATERIALIZED (SELECT * FROM paths SEMI JOIN ties ON a = x AND b = z)"""

_COUNTS_SELECT = (
    "SELECT (SELECT count(*) FROM edges) AS edges, count(*) AS triangles FROM cycles"
)


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of follower triangles in the graph."""
    return triangles.triangle_count(read_table(spark, data_dir, "follows"))


TRIANGLE_COUNT_SQL = sql.build_statement(sql.EDGES_CTE, _CYCLES_CTE, _COUNTS_SELECT)


def triangle_count_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count follower triangles with a broadcast join, provided the graph is small enough."""
    return triangles.triangle_count_broadcast(read_table(spark, data_dir, "follows"))


TRIANGLE_COUNT_BROADCAST_SQL = TRIANGLE_COUNT_SQL


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of follower triangles by sampling."""
    return triangle_estimate.approximate_triangle_count(
        read_table(spark, data_dir, "follows")
    )


def follower_file_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the follower triangles in raw follower list files of any size."""
    staging_dirs = stage_source_files(spark, data_dir, "follow_lines")
    return triangle_counts.count_file_triangles(
        spark, staging_dirs.source, staging_dirs.output
    )


FOLLOWER_FILE_TRIANGLE_COUNT_SQL = sql.build_statement(
    sql.PARSED_FOLLOWS_CTE,
    "edges AS (SELECT DISTINCT src, dst FROM listed WHERE src <> dst)",
    _CYCLES_CTE,
    _COUNTS_SELECT,
)


def verified_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count follower triangles among verified accounts, using a broadcast join if the data fits."""
    output_dir = new_work_dir(spark, "verified-triangles")
    return triangle_counts.count_verified_triangles(
        *read_network(spark, data_dir), output_dir
    )


VERIFIED_TRIANGLE_COUNT_SQL = sql.build_statement(
    """
    edges AS (
        SELECT DISTINCT src, dst
        FROM follows JOIN accounts a ON a.id = src JOIN accounts b ON b.id = dst
        WHERE src <> dst AND a.verified AND b.verified
    )""",
    _CYCLES_CTE,
    _COUNTS_SELECT,
)


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every follower triangle to a table for follow-ring analysis."""
    triangles_df = triangles.triangle_list(read_table(spark, data_dir, "follows"))
    return write_table(triangles_df, new_work_dir(spark, "triangles"))


TRIANGLE_LIST_SQL = sql.build_statement(
    sql.EDGES_CTE, _CYCLES_CTE, "SELECT * FROM cycles"
)


def triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's triangle count and the closure rate of two-hop paths through it."""
    return triangles.triangles_per_vertex(read_table(spark, data_dir, "follows"))


TRIANGLES_PER_VERTEX_SQL = sql.build_statement(
    sql.EDGES_CTE,
    sql.EDGE_IDS_CTE,
    sql.DEGREES_CTE,
    _CYCLES_CTE,
    """
    SELECT id, count(corner) AS triangles, count(corner) / nullif(through_paths, 0) AS closure
    FROM degrees LEFT JOIN (SELECT unnest([x, y, z]) AS corner FROM cycles) ON corner = id
    GROUP BY id, through_paths""",
)


def triangles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and cumulative follower triangle counts per month."""
    return triangles.triangles_by_month(read_table(spark, data_dir, "follows"))


TRIANGLES_BY_MONTH_SQL = sql.build_statement(
    """
    edges AS (
        SELECT src, dst, min(followed_at) AS since
        FROM follows WHERE src <> dst AND followed_at IS NOT NULL GROUP BY ALL
    )""",
    sql.TIMED_CYCLES_CTE,
    f"""
    SELECT date_trunc('month', {sql.utc_date("closed_at")})::DATE AS month_start,
           count(*) AS new_triangles,
           sum(count(*)) OVER (ORDER BY month_start)::BIGINT AS total_triangles
    FROM cycles GROUP BY month_start""",
)


def triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed triads by type, based on their edge directions."""
    return triangles.triangle_census(read_table(spark, data_dir, "follows"))


# The sorted out-degrees and in-degrees within a triad uniquely identify its type.
TRIANGLE_CENSUS_SQL = sql.build_statement(
    sql.EDGES_CTE,
    _TRIADS_CTE,
    """
    inside AS (
        SELECT * FROM (
            SELECT x, y, z, unnest([x, x, y, y, z, z]) AS src, unnest([y, z, x, z, x, y]) AS dst
            FROM trios
        ) SEMI JOIN edges USING (src, dst)
    ),
    profiles AS (
        SELECT list_sort([count_if(src = x), count_if(src = y), count_if(src = z)]) AS followees,
               list_sort([count_if(dst = x), count_if(dst = y), count_if(dst = z)]) AS followers
        FROM inside GROUP BY x, y, z
    ),
    shapes(shape, followees, followers) AS (
        VALUES ('cycle', [1, 1, 1], [1, 1, 1]), ('transitive', [0, 1, 2], [0, 1, 2]),
               ('pair_followed', [1, 1, 2], [0, 2, 2]), ('pair_follows', [0, 2, 2], [1, 1, 2]),
               ('pair_cycle', [1, 1, 2], [1, 1, 2]), ('two_mutual', [1, 2, 2], [1, 2, 2]),
               ('all_mutual', [2, 2, 2], [2, 2, 2])
    )""",
    """
    SELECT shape, count(profiles.followees) AS trios
    FROM shapes LEFT JOIN profiles USING (followees, followers) GROUP BY shape""",
)


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local clustering coefficient of each vertex, ignoring edge direction."""
    return cohesion.compute_clustering_coefficients(
        read_table(spark, data_dir, "follows")
    )


CLUSTERING_COEFFICIENTS_SQL = sql.build_statement(
    _TRIADS_CTE,
    "corners AS (SELECT unnest([x, y, z]) AS corner FROM trios)",
    "degrees AS (SELECT DISTINCT a AS id, degree FROM contacts)",
    """
    SELECT id, degree, count(corner) AS triangles,
           if(degree = 1, 0, 2 * count(corner) / (degree * (degree - 1))) AS coefficient
    FROM degrees LEFT JOIN corners ON corner = id GROUP BY id, degree""",
)


def triangle_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 4-truss, in which every undirected edge belongs to at least two triangles."""
    return cohesion.compute_triangle_truss(read_table(spark, data_dir, "follows"))


TRIANGLE_TRUSS_SQL = sql.build_statement(
    _UNDIRECTED_EDGES_CTE,
    """
    kept AS (
        SELECT a, b, 0::BIGINT AS support, count(*) OVER () AS size, true AS shrunk FROM ties
        UNION ALL
        SELECT one, other, count(*), count(*) OVER (), count(*) OVER () < size
        FROM (
            SELECT xy.size, unnest([xy.a, yz.a, xy.a]) AS one, unnest([xy.b, yz.b, yz.b]) AS other
            FROM kept xy JOIN kept yz ON yz.a = xy.b
            SEMI JOIN kept xz ON xz.a = xy.a AND xz.b = yz.b
            WHERE xy.shrunk
        )
        GROUP BY one, other, size HAVING count(*) >= 2
    )""",
    "SELECT least(a, b) AS low_id, greatest(a, b) AS high_id, support FROM kept WHERE NOT shrunk",
)
