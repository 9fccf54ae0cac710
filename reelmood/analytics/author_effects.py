"""Video sentiment adjusted for author bias.

The model is ``positive = mean + video effect + author effect``, fitted by ridge regression. Given
the video effects, each author's effect has a closed form. Substituting it leaves a symmetric
system in the videos alone, ``(diag(comments + penalty) - W W') effects = target``, where ``W`` has
a weight for each video and author. It is solved by preconditioned conjugate gradients. Vectors
are per-video DataFrames, and each product with ``W`` is a join and a sum. ``W`` is partitioned
once for each of its two joins, so an iteration shuffles only vectors and partial sums.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from reelmood.functions.sentiment import has_author, is_binary, safe_ratio, sum_counts
from reelmood.operators.summaries import video_counts
from reelmood.runtime.scratch import RollingMaterializer, materialize
from reelmood.runtime.session import get_shuffle_parallelism
from reelmood.skew.keyed import join_skewed
from reelmood.skew.ordered import get_max_group_rows

PENALTY = 5.0
TOLERANCE = 1e-12
MAX_ITERATIONS = 1_000


def author_adjusted_sentiment(
    comments: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each video's positive share, both raw and adjusted for author effects."""
    pair_counts = video_counts(
        comments.filter(has_author() & is_binary()), "author_name"
    )
    author_totals = pair_counts.groupBy("author_name").agg(
        F.sum("total_comments").alias("author_total"),
        F.sum("pos_count").alias("author_pos"),
    )
    pair_counts = materialize(
        join_skewed(pair_counts, author_totals, ["author_name"])
        .withColumn(
            "weight", col("total_comments") / sqrt(col("author_total") + penalty)
        )
        .withColumn("is_link", col("author_total") > col("total_comments"))
        .drop("neg_count", "neu_count")
    )
    overall_share = zeroifnull(F.sum("pos_count") / F.sum("total_comments"))
    mean, link_count = pair_counts.agg(overall_share, count_if("is_link")).first()

    total = col("total_comments")
    squared_weight = col("weight") * col("weight")
    author_residual = col("author_pos") - mean * col("author_total")
    expected = total * (mean + author_residual / (col("author_total") + penalty))
    # An author who comments on a single video affects only its diagonal entry and needs no joins.
    equations = pair_counts.groupBy("video_id").agg(
        *sum_counts("total_comments", "pos_count"),
        F.sum(col("pos_count") - expected).alias("residual"),
        (F.sum(total - squared_weight) + penalty).alias("diagonal"),
        F.sum(when(col("is_link"), squared_weight).otherwise(0)).alias("own_echo"),
    )
    # Salt hot videos and authors to spread their links over several buckets.
    rows_per_salt = get_max_group_rows(comments.sparkSession)
    equations = materialize(
        equations.withColumn("video_parts", ceil(total / rows_per_salt))
    )
    links = join_skewed(
        pair_counts.filter(col("is_link")),
        equations.select("video_id", "video_parts"),
        ["video_id"],
    ).select(
        "video_id",
        "author_name",
        "weight",
        "video_parts",
        ceil(col("author_total") / rows_per_salt).alias("author_parts"),
    )
    tasks = min(
        get_shuffle_parallelism(comments.sparkSession), link_count // rows_per_salt + 2
    )
    with (
        _cache_partitioned_links(links, "video_id", "video_parts", tasks) as by_video,
        _cache_partitioned_links(
            links, "author_name", "author_parts", tasks
        ) as by_author,
    ):
        solution = _solve_video_effects(equations, by_video, by_author, tolerance)
    return solution.select(
        "video_id",
        "total_comments",
        safe_ratio("pos_count").alias("pos_pct"),
        (mean + col("effect")).alias("adjusted_pos_pct"),
    )


@contextmanager
def _cache_partitioned_links(
    links: DataFrame, key: str, parts: str, tasks: int
) -> Iterator[DataFrame]:
    """Cache links partitioned and sorted on ``key`` and ``part``; lost blocks are recomputed."""
    salted = links.withColumn(
        "part", pmod(xxhash64("video_id", "author_name"), parts) + 1
    )
    cached = (
        salted.repartition(tasks, key, "part")
        .sortWithinPartitions(key, "part")
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _solve_video_effects(
    equations: DataFrame, by_video: DataFrame, by_author: DataFrame, tolerance: float
) -> DataFrame:
    """Add each video's ``effect``. An iteration materializes one table and collects five scalars."""
    residual = col("residual")
    diagonal = col("diagonal")
    direction = col("direction")
    matvec = col("image")
    state = equations.withColumns(
        {"effect": lit(0.0), "direction": residual / diagonal}
    )
    materialize_state = RollingMaterializer()
    for _ in range(MAX_ITERATIONS):
        state = materialize_state(
            _with_matrix_vector_product(state, by_video, by_author)
        )
        max_correction, norm, curvature, cross_term, matvec_norm = state.agg(
            zeroifnull(F.max(F.abs(residual / diagonal))),
            F.sum(residual * residual / diagonal),
            F.sum(direction * matvec),
            F.sum(residual * matvec / diagonal),
            F.sum(matvec * matvec / diagonal),
        ).first()
        if max_correction <= tolerance:
            return state
        step = norm / curvature
        next_norm = norm - 2 * step * cross_term + step * step * matvec_norm
        next_residual = residual - step * matvec
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + max(next_norm / norm, 0.0) * direction,
            }
        )
    raise ArithmeticError(
        f"video effects did not settle in {MAX_ITERATIONS} iterations"
    )


def _with_matrix_vector_product(
    state: DataFrame, by_video: DataFrame, by_author: DataFrame
) -> DataFrame:
    """Set ``image`` to the product of the system matrix and the ``direction`` vector."""

    def join_salted(
        links: DataFrame, vector: DataFrame, key: str, value: str, parts: str
    ) -> DataFrame:
        salt = explode(sequence(lit(1), parts)).alias("part")
        return links.join(vector.select(key, value, salt), [key, "part"])

    author_sums = (
        join_salted(by_video, state, "video_id", "direction", "video_parts")
        .groupBy("author_name", "author_parts")
        .agg(F.sum(col("weight") * col("direction")).alias("gathered"))
    )
    video_sums = (
        join_salted(by_author, author_sums, "author_name", "gathered", "author_parts")
        .groupBy("video_id")
        .agg(F.sum(col("weight") * col("gathered")).alias("echo"))
    )
    matvec = (col("diagonal") + col("own_echo")) * col("direction") - zeroifnull("echo")
    return (
        state.join(video_sums, "video_id", "left")
        .withColumn("image", matvec)
        .drop("echo")
    )
