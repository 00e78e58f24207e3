"""Common table expressions (CTEs) and helpers shared by the DuckDB specifications."""


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + select


def parse_bigint(expr: str) -> str:
    """Return a SQL expression that parses ``expr`` as a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_double(expr: str) -> str:
    """Return a SQL expression that parses ``expr`` as a finite double, or null if invalid."""
    return f"""
        CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST({expr} AS DOUBLE))
             THEN TRY_CAST({expr} AS DOUBLE) END"""


def utc_date(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of ``timestamp``."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


EDGES_CTE = "edges AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst)"

EDGE_IDS_CTE = "ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"

DEGREES_CTE = """
degrees AS (
    SELECT *, followers * followees - mutual AS through_paths FROM (
        SELECT id, (SELECT count(*) FROM edges WHERE dst = id) AS followers,
               (SELECT count(*) FROM edges WHERE src = id) AS followees,
               (SELECT count(*) FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
                WHERE a.src = id) AS mutual
        FROM ids
    )
)"""

TIMED_CYCLES_CTE = """
cycles AS (
    SELECT a.src AS x, b.src AS y, c.src AS z, greatest(a.since, b.since, c.since) AS closed_at
    FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst AND c.dst = a.src
    WHERE a.src < b.src AND a.src < c.src
)"""

ACCOUNT_LINKS_CTE = """
links AS (SELECT * FROM follows WHERE dst IS NOT NULL AND src IN (SELECT id FROM accounts))"""

LINK_VERTICES_CTE = """
vertices AS (
    SELECT id, 1 / count(*) OVER () AS rank
    FROM (SELECT src AS id FROM links UNION SELECT dst FROM links)
)"""

ACCOUNT_GRAPH_CTE = f"""
vertices AS (SELECT id, 1 / count(*) OVER () AS rank FROM accounts),{ACCOUNT_LINKS_CTE}"""

VALID_EVENTS_CTE = """
usable AS (
    SELECT DISTINCT * FROM follow_events
    WHERE kind IN ('follow', 'unfollow')
      AND src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
)"""

LATEST_EVENTS_CTE = f"""{VALID_EVENTS_CTE},
last_events AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1
)"""

PARSED_ADJACENCY_CTE = f"""
split_lines AS (SELECT file_name, line, string_split(line, ':') AS field FROM adjacency_lines),
parsed AS (
    SELECT file_name, line,
           {parse_bigint("field[1]")} AS id,
           [{parse_bigint("item")} FOR item IN string_split(field[2], ',') IF item <> ''] AS neighbors,
           {parse_double("field[3]")} AS rank,
           CASE WHEN len(field) < 3 THEN 'fields'
                WHEN id IS NULL THEN 'id'
                WHEN list_count(neighbors) < len(neighbors) THEN 'neighbor'
                WHEN rank IS NULL THEN 'rank' END AS reason
    FROM split_lines
)"""

PARSED_FOLLOWS_CTE = f"""
listed AS (
    SELECT {parse_bigint("trim(field[1], ' ')")} AS src, {parse_bigint("trim(field[2], ' ')")} AS dst
    FROM (SELECT string_split(line, ',') AS field FROM follow_lines)
    WHERE len(field) = 2 AND src IS NOT NULL AND dst IS NOT NULL
)"""

UNIFORM_TELEPORT_CTE = """
surfers AS (
    SELECT 0 AS graph, id, rank, 1 / count(*) OVER () AS landing, landing AS teleport,
           0.15 AS alpha
    FROM vertices
)"""

UNIT_WEIGHT_LINKS_CTE = """
weighted AS (
    SELECT graph, src, dst, 1 AS weight FROM links JOIN surfers ON surfers.id = links.src
)"""


def power_iteration_cte(condition: str = "iteration < 10") -> str:
    """Return CTEs that run power iteration while the latest iteration satisfies ``condition``.

    The CTEs read ``surfers(graph, id, rank, landing, teleport, alpha)`` and ``weighted(graph, src,
    dst, weight)``. They define ``steps`` (all iterations) and ``ranks`` (the final iteration).
    """
    return f"""
shares AS MATERIALIZED (
    SELECT graph, src, dst, weight / sum(weight) OVER (PARTITION BY graph, src) AS share
    FROM weighted
),
steps AS (
    SELECT 0 AS iteration, graph, id, landing::DOUBLE AS landing, teleport::DOUBLE AS teleport,
           alpha::DOUBLE AS alpha, senders.id IS NULL AS dangling, 0::DOUBLE AS mass,
           rank::DOUBLE AS rank, 'infinity'::DOUBLE AS movement
    FROM surfers LEFT JOIN (SELECT DISTINCT graph, src AS id FROM shares) senders USING (graph, id)
    UNION ALL
    SELECT iteration + 1, graph, id, landing, teleport, alpha, dangling, held, next_rank,
           sum(abs(next_rank - rank)) OVER (PARTITION BY graph)
    FROM (
        SELECT *, sum(if(dangling, rank, 0)) OVER (PARTITION BY graph) AS held,
               alpha * teleport + (1 - alpha) * (coalesce(incoming, 0) + held * landing)
               AS next_rank
        FROM steps LEFT JOIN (
            SELECT shares.graph, dst AS id, sum(rank * share) AS incoming
            FROM shares JOIN steps ON steps.graph = shares.graph AND steps.id = shares.src
            GROUP BY ALL
        ) USING (graph, id)
        WHERE {condition}
    )
),
ranks AS (SELECT * FROM steps QUALIFY iteration = max(iteration) OVER ())"""


PAGERANK_CTE = f"{UNIFORM_TELEPORT_CTE},{UNIT_WEIGHT_LINKS_CTE},{power_iteration_cte()}"
"""Ten PageRank iterations over ``vertices(id, rank)`` and ``links(src, dst)``, as ``ranks``."""
