"""Hitting probabilities for a goal state in a Markov chain estimated from transition counts.

The probabilities satisfy a sparse linear system, which is solved using only joins:

- States with a single successor form chains, which are compressed by pointer jumping in a
  logarithmic number of iterations.
- States with low in-degree and out-degree, such as the pages of a paginated list, are eliminated
  exactly. Each iteration removes a random independent set, so this phase is also logarithmic.
- The remaining states are solved with the generalised conjugate residual (GCR) method (Eisenstat,
  Elman and Schultz, 1983). Each iteration takes the optimal step in a new search direction, so a
  cycle costs one or two iterations regardless of its weight. Weighting states by their visits
  makes the system positive definite, because no state's outflow exceeds its inflow, so every
  iteration reduces the residual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize, materialize_and_count, succession

# Maximum number of previous search directions to orthogonalize against. This bounds row width.
_MAX_SEARCH_DIRECTIONS = 32
_IS_OUTGOING_SQL = "(state != target)"


def compute_hitting_probability(
    transition_counts: DataFrame, goal: str, tolerance: float = 1e-13
) -> DataFrame:
    """Return each `state` with its `visits` and its `probability` of ever reaching the goal.

    `transition_counts` has one row per `source` and `target` with a `weight`; a null source marks
    the start of a walk. Visits with no following transition are exits. The goal is an absorbing
    state. The result satisfies every state's equation to within `tolerance`, and is exactly 0
    where the goal is unreachable.
    """
    source = col("source")
    target = col("target")
    weight = col("weight")
    transition_counts = materialize(transition_counts, "moves")
    # Self-loops only delay the outcome, so consecutive visits to a state count once in `stays`.
    states = transition_counts.groupBy(target.alias("state")).agg(
        F.sum(weight).alias("visits"),
        F.sum(when(~source.eqNullSafe(target), weight)).alias("stays"),
    )
    outgoing = transition_counts.filter(source != target).withColumnRenamed(
        "source", "state"
    )
    out_degrees = outgoing.groupBy("state").agg(F.count("*").alias("ways"))
    states = materialize(states.join(out_degrees, "state", "left"), "states")
    transitions = outgoing.join(states, "state").withColumn("p", weight / col("stays"))

    is_chain = col("ways") == 1
    transition_cols = ["state", "target", "p"]
    shortcuts = _compress_chains(transitions.filter(is_chain).select(transition_cols))
    branches = materialize(
        _apply_shortcuts(
            transitions.filter(~is_chain).select(transition_cols), shortcuts
        ),
        "steps",
    )
    core, eliminated = _eliminate_states(branches, states.select("state", "stays"))
    core_solution = _solve_linear_system(
        core.select("state", "stays").distinct(), core, goal, tolerance
    )

    solved = core_solution.union(
        states.filter(col("state") == goal).select("state", lit(1.0))
    )
    for removed in reversed(eliminated):
        successors_by_state = removed.join(
            solved.toDF("target", "chance"), "target"
        ).groupBy("state")
        weighted_probability = F.sum(col("p") * col("chance")).alias("chance")
        solved = solved.union(
            materialize(successors_by_state.agg(weighted_probability), "chances")
        )
    chain_states = shortcuts.join(solved.toDF("target", "chance"), "target")
    probabilities = solved.union(chain_states.select("state", col("p") * col("chance")))
    clipped_probability = least(greatest(zeroifnull("chance"), lit(0.0)), lit(1.0))
    return states.join(probabilities, "state", "left").select(
        "state", "visits", clipped_probability.alias("probability")
    )


def _apply_shortcuts(transitions: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Extend each transition through the shortcut that starts at its target, if there is one."""
    return transitions.join(
        shortcuts.toDF("target", "beyond", "share"), "target", "left"
    ).select(
        "state",
        coalesce("beyond", "target").alias("target"),
        (col("p") * coalesce("share", lit(1.0))).alias("p"),
        col("beyond").isNotNull().alias("went_on"),
    )


def _compress_chains(chain_transitions: DataFrame) -> DataFrame:
    """Map each single-successor state to the end of its chain by pointer jumping.

    Cycles have no end, so iteration also stops once the number of extended shortcuts is unchanged.
    """
    with succession("bridges") as checkpoint:
        shortcuts, num_extended = checkpoint(chain_transitions), None
        while True:
            extended = checkpoint(_apply_shortcuts(shortcuts, shortcuts))
            prev_num_extended, num_extended = (
                num_extended,
                extended.filter("went_on").count(),
            )
            shortcuts = extended.drop("went_on")
            if num_extended in (0, prev_num_extended):
                return materialize(shortcuts, "bridges")


def _eliminate_states(
    transitions: DataFrame, states: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Eliminate low-degree states; return remaining transitions and those removed per iteration."""
    weight = F.sum(col("p") * col("stays")).alias("weight")
    flows = transitions.join(states, "state").groupBy("state", "target").agg(weight)
    transitions = _normalize_transitions(flows, states)
    eliminated = []
    with succession("steps") as checkpoint:
        while True:
            removable, count = materialize_and_count(
                _select_removable_states(transitions, len(eliminated)), "simple"
            )
            if not count:
                return (
                    materialize(transitions.filter(_IS_OUTGOING_SQL), "core"),
                    eliminated,
                )
            eliminated.append(removable)
            transitions = checkpoint(
                _normalize_transitions(_bypass_states(transitions, removable), states)
            )


def _normalize_transitions(flows: DataFrame, states: DataFrame) -> DataFrame:
    """Add the transition probability `p`, excluding self-loop weight from the `stays` denominator."""
    self_loops = flows.filter(f"NOT {_IS_OUTGOING_SQL}").select(
        "state", col("weight").alias("returns")
    )
    net_entries = (col("stays") - zeroifnull("returns")).alias("stays")
    states = states.join(self_loops, "state", "left").select("state", net_entries)
    return join_null_safe(flows, states, ["state"]).withColumn(
        "p", try_divide("weight", "stays")
    )


def _select_removable_states(transitions: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing transitions of an independent set of low-degree states.

    A state qualifies if eliminating it would not increase the number of transitions.
    """
    outgoing = transitions.filter(_IS_OUTGOING_SQL).select("state", "target", "p")
    endpoints = outgoing.select(
        posexplode(array("state", "target")).alias("is_entry", "state")
    )
    in_degree = F.sum("is_entry")
    out_degree = F.sum(1 - col("is_entry"))
    is_low_degree = (out_degree > 0) & (
        in_degree * out_degree <= in_degree + out_degree
    )
    candidates = (
        endpoints.groupBy("state")
        .agg(is_low_degree.alias("is_simple"))
        .filter("is_simple")
    )
    candidate_edges = join_null_safe(outgoing, candidates, ["state"], "left_semi")
    conflicts = join_null_safe(
        candidate_edges, candidates.toDF("target", "is_simple"), ["target"], "left_semi"
    )
    defer_source = xxhash64(lit(seed), "state") > xxhash64(lit(seed), "target")
    deferred = conflicts.select(
        when(defer_source, col("state")).otherwise(col("target"))
    )
    return join_null_safe(
        candidate_edges, deferred.toDF("state").distinct(), ["state"], "left_anti"
    )


def _bypass_states(transitions: DataFrame, removed: DataFrame) -> DataFrame:
    """Redistribute each removed state's incoming flow to its successors."""
    remaining = join_null_safe(
        transitions, removed.select("state").distinct(), ["state"], "left_anti"
    )
    return (
        remaining.join(removed.toDF("target", "beyond", "share"), "target", "left")
        .groupBy("state", coalesce("beyond", "target").alias("target"))
        .agg(F.sum(col("weight") * coalesce("share", lit(1.0))).alias("weight"))
    )


def _solve_linear_system(
    states: DataFrame, transitions: DataFrame, goal: str, tolerance: float
) -> DataFrame:
    """Solve for each state's hitting probability (`chance`) using GCR.

    Each row stores its component of every retained search direction and of that direction's
    `image`, its product with the system matrix.
    """
    weight, residual, image, images = map(col, ("stays", "residual", "image", "images"))
    initial_residuals = transitions.groupBy("state").agg(
        total(when(col("target") == goal, col("p"))).alias("residual")
    )
    empty_array = array().cast("array<double>")
    solver_df = states.select("state", weight).join(initial_residuals, "state")
    solver_df = solver_df.withColumns(
        {"chance": lit(0.0), "directions": empty_array, "images": empty_array}
    )
    num_directions = 0
    with succession("solver") as checkpoint:
        while True:
            observation = Observation()
            inner_products = [
                total(weight * image * images[i]).alias(f"{i}")
                for i in range(num_directions)
            ]
            max_residual = zeroifnull(F.max(F.abs(residual))).alias("largest")
            solver_df = checkpoint(
                _apply_matrix_to_residual(solver_df, transitions).observe(
                    observation, max_residual, *inner_products
                )
            )
            if observation.get["largest"] <= tolerance:
                return materialize(solver_df.select("state", "chance"), "chances")
            solver_df = _run_solver_step(
                solver_df, [observation.get[f"{i}"] for i in range(num_directions)]
            )
            num_directions = min(num_directions + 1, _MAX_SEARCH_DIRECTIONS)


def _apply_matrix_to_residual(
    solver_df: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Add `image`, the product of the system matrix (I - P) and the residual."""
    successor_residuals = (
        transitions.join(
            solver_df.select(col("state").alias("target"), "residual"), "target"
        )
        .groupBy("state")
        .agg(F.sum(col("p") * col("residual")).alias("ahead"))
    )
    image = col("residual") - zeroifnull("ahead")
    return (
        solver_df.join(successor_residuals, "state", "left")
        .withColumn("image", image)
        .drop("ahead")
    )


def _run_solver_step(solver_df: DataFrame, inner_products: list[float]) -> DataFrame:
    """Orthogonalize the residual into a new search direction and take the optimal step along it."""
    coefficients = lit(inner_products).cast("array<double>")

    def orthogonalize(vector_col: str, basis_col: str) -> Column:
        projections = zip_with(
            basis_col, coefficients, lambda value, coefficient: value * coefficient
        )
        return aggregate(projections, col(vector_col), lambda acc, x: acc - x)

    def prepend_to_basis(vector_col: str) -> Column:
        return F.slice(
            array_prepend(f"{vector_col}s", col(vector_col) / squared_norm**0.5),
            1,
            _MAX_SEARCH_DIRECTIONS,
        )

    weight = col("stays")
    residual = col("residual")
    image = col("image")
    solver_df = solver_df.withColumns(
        {
            "direction": orthogonalize("residual", "directions"),
            "image": orthogonalize("image", "images"),
        }
    )
    squared_norm, dot_product = solver_df.agg(
        F.sum(weight * image * image), F.sum(weight * image * residual)
    ).first()
    if not dot_product:
        raise ValueError("The moves are not those of walks that begin and end.")
    return solver_df.withColumns(
        {
            "chance": col("chance") + col("direction") * (dot_product / squared_norm),
            "residual": residual - image * (dot_product / squared_norm),
            "directions": prepend_to_basis("direction"),
            "images": prepend_to_basis("image"),
        }
    ).drop("direction", "image")
