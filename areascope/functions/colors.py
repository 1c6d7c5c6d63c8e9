"""Colours for displaying clusters on maps."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNLABELLED_COLOR = "#808080"


def rainbow_palette(count: int) -> list[str]:
    """Return `count` evenly spaced hex colours from a 256-step violet-to-red scale."""
    colors = []
    for index in range(count):
        fraction = min(256 * index // max(count - 1, 1), 255) / 255
        channels = (
            min(abs(2 * fraction - 0.5), 1),
            math.sin(math.pi * fraction),
            math.cos(math.pi * fraction / 2),
        )
        colors.append(
            "#" + "".join(f"{round(255 * channel):02x}" for channel in channels)
        )
    return colors


def cluster_color(cluster: Column, palette: Sequence[str]) -> Column:
    """Map a cluster ID to a palette colour. Cluster 1 gets the first, cluster 0 the last, and null gets grey."""
    if not palette:
        raise ValueError("The palette needs at least one colour.")
    color = F.get(
        F.lit(list(palette)), F.pmod(cluster - 1, F.lit(len(palette))).cast("int")
    )
    return F.coalesce(color, F.lit(UNLABELLED_COLOR))
