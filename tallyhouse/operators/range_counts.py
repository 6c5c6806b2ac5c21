"""Count the points inside many bounding boxes without materializing box-point pairs.

Each task processes one block of boxes and one block of points. Every distinct bound becomes a
bitmap of the points that satisfy it, so a box costs one bitwise AND per bound and emits one
partial count per point block.
"""

import math
import operator
from collections.abc import Mapping
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import replicate_for_block_join

# At these sizes a bitmap takes 32 KB, and a task caches up to 64 MB of bitmaps.
BOX_BLOCK, POINT_BLOCK = 1 << 16, 1 << 18
_MAX_STORED_BITMAPS = 2_048


def count_points_in_boxes(
    boxes: DataFrame,
    key: str,
    points: DataFrame,
    bounds: Mapping[str, tuple[str, str]],
    box_block: int = BOX_BLOCK,
    point_block: int = POINT_BLOCK,
) -> DataFrame:
    """Return each box's `key` and the `count` of points that satisfy all of its bounds.

    `bounds` maps each point coordinate to the box columns holding its lower and upper bound. Both
    are inclusive, and null means unbounded. A null coordinate satisfies no bound. Points are
    assigned to blocks by all their columns, so include an id to avoid skew. Both inputs are read
    twice.
    """
    predicates = {
        column: (coordinate, compare)
        for coordinate, columns in bounds.items()
        for column, compare in zip(columns, (np.greater_equal, np.less_equal))
    }

    def count_block(box_table: pa.Table, point_table: pa.Table) -> pa.Table:
        values = {
            name: point_table[name].cast(pa.float64()).to_numpy() for name in bounds
        }

        @lru_cache(_MAX_STORED_BITMAPS)
        def build_bitmap(column: str, bound: float) -> int:
            coordinate, compare = predicates[column]
            bits = np.packbits(compare(values[coordinate], bound), bitorder="little")
            return int.from_bytes(bits.tobytes(), "little")

        def count_in_box(box: dict[str, float | None]) -> int:
            bitmaps = (
                build_bitmap(column, bound)
                for column, bound in box.items()
                if bound is not None
            )
            return reduce(operator.and_, bitmaps, all_points_mask).bit_count()

        all_points_mask = (1 << point_table.num_rows) - 1
        counts = map(count_in_box, box_table.select(list(predicates)).to_pylist())
        return pa.table({key: box_table[key], "count": pa.array(counts, pa.int64())})

    box_side = ("_box_block", max(1, math.ceil(boxes.count() / box_block)))
    min_point_blocks = math.ceil(
        points.sparkSession.sparkContext.defaultParallelism / box_side[1]
    )
    point_side = (
        "_point_block",
        max(min_point_blocks, math.ceil(points.count() / point_block)),
    )
    block_keys = (box_side[0], point_side[0])
    replicated_boxes = replicate_for_block_join(
        boxes.select(key, *predicates), [key], box_side, point_side
    )
    replicated_points = replicate_for_block_join(
        points, points.columns, point_side, box_side
    ).select(*block_keys, *bounds)
    schema = StructType([boxes.schema[key]]).toNullable().add("count", "long")
    partial_counts = (
        replicated_boxes.groupBy(*block_keys)
        .cogroup(replicated_points.groupBy(*block_keys))
        .applyInArrow(count_block, schema)
    )
    return partial_counts.groupBy(key).agg(F.sum("count").alias("count"))
