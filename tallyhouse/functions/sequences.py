"""Array functions over one series' cumulative totals in date order. Indices are zero-based.

Cumulative totals rarely decrease, so each function limits its expensive work to the decreases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let
from tallyhouse.functions.measures import clamp_non_negative, median_of_sorted

# Number of reports on each side of a decrease used to compute the median increment.
_NEARBY_REPORTS = 7


def isotonic_fit(values: Column) -> Column:
    """Return the least-squares non-decreasing fit to `values`, using the pool adjacent violators algorithm (PAVA)."""

    def make_block(total: Column, size: Column, index: Column) -> Column:
        return F.struct(total.alias("amount"), size.alias("size"), index.alias("place"))

    def block_mean(block: Column) -> Column:
        return block["amount"] / block["size"]

    def merge_if_violating(current: Column, previous: Column) -> Column:
        merged = make_block(
            previous["amount"] + current["amount"],
            previous["size"] + current["size"],
            previous["place"],
        )
        return F.when(block_mean(previous) > block_mean(current), merged).otherwise(
            current
        )

    def append_value(blocks: Column, value: Column) -> Column:
        new_block = make_block(value, F.lit(1), F.size(blocks))
        merged_block = F.aggregate(F.reverse(blocks), new_block, merge_if_violating)
        pooled_blocks = let(
            merged_block,
            lambda block: F.concat(F.slice(blocks, 1, block["place"]), F.array(block)),
        )
        is_violation = block_mean(F.try_element_at(blocks, F.lit(-1))) > value
        return F.when(is_violation, pooled_blocks).otherwise(
            F.concat(blocks, F.array(new_block))
        )

    doubles = values.cast("array<double>")
    blocks = F.aggregate(
        doubles,
        F.array().cast("array<struct<amount: double, size: int, place: int>>"),
        append_value,
    )
    fitted = F.flatten(
        F.transform(
            blocks, lambda block: F.array_repeat(block_mean(block), block["size"])
        )
    )
    return F.when(F.sort_array(values) == values, doubles).otherwise(fitted)


def places_of_last_half(values: Column) -> Column:
    """For each value, return the index of the latest preceding value that is at most half of it.

    Uses binary search within the last non-decreasing run that starts at or below that threshold.
    """

    def binary_search(
        run_starts: Column, strides: Column, value: Column, index: Column
    ) -> Column:
        def is_at_most_half(candidate_index: Column) -> Column:
            return (candidate_index < index) & (
                F.get(values, candidate_index) <= F.shiftright(value, 1)
            )

        def advance(best_index: Column, stride: Column) -> Column:
            return F.when(
                is_at_most_half(best_index + stride), best_index + stride
            ).otherwise(best_index)

        return F.aggregate(
            strides, F.array_max(F.filter(run_starts, is_at_most_half)), advance
        )

    powers_of_two = F.filter(
        F.lit([1 << power for power in range(30, -1, -1)]),
        lambda stride: stride < F.size(values),
    )
    return let(
        F.array(F.array_prepend(_find_decrease_indices(values), 0), powers_of_two),
        lambda args: F.transform(
            values, lambda value, index: binary_search(args[0], args[1], value, index)
        ),
    )


def places_of_slips(values: Column) -> Column:
    """Return the indices of transient outliers: dips and spikes that later revert.

    A decrease is transient if a single increment crosses its midpoint upward and is closer in size to a full
    rebound (the decrease plus two median increments) than to the median increment. Spikes last at most seven reports.
    If a decrease matches both a dip and a spike, the shorter is used. Other decreases are permanent corrections.
    """

    def increment_at(index: Column) -> Column:
        return F.get(values, index) - F.get(values, index - 1)

    def find_outlier_indices(drop_index: Column) -> Column:
        last_index = F.size(values) - 1
        nearby = F.sequence(
            F.greatest(drop_index - _NEARBY_REPORTS, F.lit(1)),
            F.least(drop_index + _NEARBY_REPORTS, last_index),
        )
        median_increment = let(
            F.sort_array(F.transform(nearby, increment_at).cast("array<double>")),
            median_of_sorted,
        )
        min_jump = (
            1.5 * clamp_non_negative(median_increment) - increment_at(drop_index) / 2
        )
        midpoint = F.get(values, drop_index) - increment_at(drop_index) / 2
        rebound_index = F.array_min(
            F.filter(
                F.sequence(drop_index, last_index),
                lambda i: F.get(values, i) > midpoint,
            )
        )
        spike_start = (
            F.array_max(
                F.filter(
                    F.sequence(F.lit(0), drop_index - 1),
                    lambda i: F.get(values, i) < midpoint,
                )
            )
            + 1
        )
        dip = F.when(
            increment_at(rebound_index) >= min_jump,
            F.sequence(drop_index, rebound_index - 1),
        )
        spike = F.when(
            (increment_at(spike_start) >= min_jump)
            & (drop_index - spike_start <= _NEARBY_REPORTS),
            F.sequence(spike_start, drop_index - 1),
        )
        return let(F.array(dip, spike), _shorter_array)

    return F.flatten(
        F.array_compact(
            F.transform(_find_decrease_indices(values), find_outlier_indices)
        )
    )


def _shorter_array(pair: Column) -> Column:
    """Return the shorter of two arrays, ignoring nulls and preferring the first on a tie."""
    return F.when(F.array_size(pair[1]) < F.array_size(pair[0]), pair[1]).otherwise(
        F.coalesce(pair[0], pair[1])
    )


def _find_decrease_indices(values: Column) -> Column:
    """Return the indices of values that are less than the previous value."""
    return F.array_compact(
        F.transform(
            values, lambda value, index: F.when(value < F.get(values, index - 1), index)
        )
    )
