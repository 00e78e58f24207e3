"""PageRank jobs that read and write adjacency files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import storage
from linkrank.functions.numeric import DEFAULT_ALPHA
from linkrank.operators.graph import adjacency_to_edges
from linkrank.operators.pagerank import (
    pagerank_adjacency,
    pagerank_fixed_rules,
    with_ranks,
)
from linkrank.operators.surfer import (
    DEFAULT_ITERATIONS,
    RankVectorSpec,
    validate_alpha,
    validate_iterations,
    run_power_iteration,
)
from linkrank.sources.adjacency import AdjacencyFiles, write_adjacency
from linkrank.sources.chains import chain_adjacency
from linkrank.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)


def generate_chain_files(spark: SparkSession, k: int, output: str) -> None:
    """Write the benchmark graph of k chains of k vertices as adjacency files."""
    chains = chain_adjacency(spark, k)
    storage.require_absent(spark, output)
    write_adjacency(chains, output)


def rank_adjacency_files(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
    fixed_rules: bool = False,
) -> None:
    """Run PageRank on the adjacency files in ``source`` and write files that can seed another run.

    Args:
        quarantine: Table path for rejected lines. If omitted, a rejected line fails the job.
        fixed_rules: Treat any input as 1000 chains of 1000 vertices. Each vertex sends its full
            rank to every neighbor, ids that are multiples of 1000 are dangling, N is one million,
            and duplicate ids are allowed.
    """
    validate_alpha(alpha)
    validate_iterations(iterations)
    storage.require_absent(spark, output, quarantine)
    files = AdjacencyFiles(spark, source)
    files.screen(quarantine, allow_repeats=fixed_rules)
    if fixed_rules:
        ranked = pagerank_fixed_rules(
            files.valid_lines(), files.records(), iterations, alpha=alpha
        )
    else:
        ranked = pagerank_adjacency(files.records(), iterations, alpha=alpha)
    write_adjacency(ranked, output)


class ResumableRanking:
    """PageRank computation that checkpoints to ``state_dir`` so that a later run can resume it.

    The neighbor lists are static and are written once. The ranks are checkpointed after every
    iteration, versioned by iteration number. Partially written checkpoints are ignored, and a run
    deletes each checkpoint it wrote once the next one is committed.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._spark = spark
        self._screened = f"{state_dir}/_SCREENED"
        self._neighbors = SnapshotTable(
            spark, f"{state_dir}/neighbors", "id BIGINT, neighbors ARRAY<BIGINT>"
        )
        self._ranks = SnapshotTable(
            spark, f"{state_dir}/ranks", "id BIGINT, rank DOUBLE, alpha DOUBLE", keep=1
        )

    def completed(self) -> int | None:
        """Return the number of completed iterations, or ``None`` if the input is not loaded yet."""
        return self._ranks.latest_version()

    def load(
        self, source: str, quarantine: str | None = None, alpha: float = DEFAULT_ALPHA
    ) -> None:
        """Load the adjacency files in ``source`` and checkpoint their records as iteration 0."""
        files = AdjacencyFiles(self._spark, source)
        # A run interrupted before the final step may already have completed the earlier ones.
        if not storage.exists(self._spark, self._screened):
            files.screen(quarantine)
            storage.touch(self._spark, self._screened)
        self._neighbors.publish(files.records(), version=0)
        self._ranks.publish(
            files.records().withColumn("alpha", F.lit(float(alpha))), version=0
        )

    def advance(self, iterations: int, alpha: float = DEFAULT_ALPHA) -> None:
        """Run and checkpoint the remaining iterations, up to a total of ``iterations``."""
        completed = self.completed()
        if completed is None or completed > iterations:
            raise ValueError(
                f"cannot get to iteration {iterations} from the saved iteration {completed}"
            )
        saved_ranks = self._ranks.read()
        if not saved_ranks.filter(F.col("alpha") != alpha).isEmpty():
            raise ValueError(
                f"the saved iterations were not run with the teleport probability {alpha}"
            )
        run_power_iteration(
            adjacency_to_edges(self._neighbors.read()),
            saved_ranks,
            [RankVectorSpec(alpha=alpha, start="rank")],
            iterations=iterations,
            completed=completed,
            after_iteration=lambda iteration, ranks: self._ranks.publish(
                ranks, iteration
            ),
        )

    def adjacency(self) -> DataFrame:
        """Return ``id, neighbors, rank`` as of the latest checkpoint."""
        return with_ranks(self._neighbors.read(), self._ranks.read())


def rank_adjacency_files_resumably(
    spark: SparkSession,
    source: str,
    output: str,
    state: str | ResumableRanking,
    quarantine: str | None = None,
    *,
    alpha: float = DEFAULT_ALPHA,
    iterations: int = DEFAULT_ITERATIONS,
    stop_after: int | None = None,
) -> None:
    """Run PageRank on adjacency files, checkpointing each iteration so that a rerun can resume.

    Args:
        state: Checkpoint directory. Once it contains a checkpoint, ``source`` is no longer read. To
            pause and resume within one process, pass the same :class:`ResumableRanking` each time.
            That instance owns the checkpoint it paused at, so it also cleans that checkpoint up.
        stop_after: Pause after this iteration without writing ``output``.
    """
    validate_alpha(alpha)
    validate_iterations(iterations)
    storage.require_absent(spark, output)
    ranking = (
        state if isinstance(state, ResumableRanking) else ResumableRanking(spark, state)
    )
    if ranking.completed() is None:
        ranking.load(source, quarantine, alpha)
    else:
        log.info("resuming after iteration %d", ranking.completed())
    ranking.advance(
        iterations if stop_after is None else min(stop_after, iterations), alpha
    )
    if ranking.completed() == iterations:
        write_adjacency(ranking.adjacency(), output)
