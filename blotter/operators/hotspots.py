"""Places where incidents lately rose beyond chance: a space-time scan over circles and recent days."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

RADII_KM = (1, 2, 3)
RECENT_DAYS = (7, 14, 28)
EARTH_KM = 6371.0
TILE = 10  # cells of 0.01 degrees along a tile's side
LOCATIONS_AT_ONCE = 256
# The chance of a score is off by 0.016 (one standard deviation) at most.
SHUFFLES = 999
SEED = 7

RECENT = [f"last_{days}" for days in RECENT_DAYS]
FOUND = "cell_y long, cell_x long, radius_km int, days int, observed long, expected double, score double"


def incident_locations(incidents: DataFrame, as_of: str) -> DataFrame:
    """Different incidents per coordinate in the year that ends with ``as_of``: all, and those of the last days."""
    age = F.date_diff(F.lit(as_of).cast("date"), "crime_date")
    cells = [F.expr(f"CAST(FLOOR(TRY_CAST({x} AS DECIMAL(38,9)), 2) * 100 AS BIGINT)") for x in ("latitude", "longtitude")]
    points = (
        incidents.select("incident_num", "crime_date", "latitude", "longtitude")
        .where(age.between(0, 364) & ~((c("latitude") == 0) & (c("longtitude") == 0)))
        .dropna()
        .distinct()
    )
    located = points.select("latitude", "longtitude", cells[0].alias("cell_y"), cells[1].alias("cell_x"), age.alias("age"))
    recent = [F.count_if(c("age") < days).alias(name) for days, name in zip(RECENT_DAYS, RECENT)]
    return located.groupBy("cell_y", "cell_x", "latitude", "longtitude").agg(F.count(F.lit(1)).alias("points"), *recent)


def by_tile(locations: DataFrame) -> DataFrame:
    """Each location once per tile that holds cells with middles near the location's own cell."""
    degree_km = EARTH_KM * math.pi / 180
    reach = 100 * max(RADII_KM) / degree_km
    # Cells get narrower away from the equator. The width goes by cell, so a tile gets all locations of a cell or none.
    narrowing = F.cos(F.radians(F.greatest(F.abs("cell_y"), F.abs(c("cell_y") + 1)) / 100 + max(RADII_KM) / degree_km))

    def tiles(cell: str, cells: Column) -> Column:
        return F.explode(F.sequence(F.floor((c(cell) - cells) / TILE), F.floor((c(cell) + cells) / TILE)))

    tall = locations.withColumn("tile_y", tiles("cell_y", F.lit(math.ceil(reach))))
    return tall.withColumn("tile_x", tiles("cell_x", F.ceil(reach / F.greatest(narrowing, F.lit(0.01))))).groupBy("tile_y", "tile_x")


def middles(tile: pd.DataFrame) -> pd.DataFrame:
    """The cells that a tile itself holds, in order."""
    own = (tile["cell_y"] // TILE == tile["tile_y"]) & (tile["cell_x"] // TILE == tile["tile_x"])
    return tile.loc[own, ["cell_y", "cell_x"]].drop_duplicates().sort_values(["cell_y", "cell_x"])


def in_circles(cells: pd.DataFrame, locations: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (location, ...) over the circles around the cells' middles: (radius, cell, ...)."""
    total = np.zeros((len(RADII_KM), len(cells), *counts.shape[1:]))
    lat, lon = (np.radians((cells[x].to_numpy()[:, None] + 0.5) / 100) for x in ("cell_y", "cell_x"))
    for at in range(0, len(locations), LOCATIONS_AT_ONCE):
        part = slice(at, at + LOCATIONS_AT_ONCE)
        lat_2, lon_2 = (np.radians(locations[x].to_numpy()[part]) for x in ("latitude", "longtitude"))
        chord = np.sin((lat_2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat_2) * np.sin((lon_2 - lon) / 2) ** 2
        km = 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip(chord, 0, 1)))
        for r, radius in enumerate(RADII_KM):
            total[r] += np.tensordot((km <= radius).astype(float), counts[part], 1)
    return total


def score(observed: np.ndarray, expected: np.ndarray, n: int) -> np.ndarray:
    """Log likelihood ratio of a raised rate inside a circle; 0 where no more than expected happened."""
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = observed * np.log(observed / expected)
        outside = np.where(observed < n, (n - observed) * np.log((n - observed) / (n - expected)), 0)
        return np.where(observed > expected, inside + outside, 0)


def best_circles(tile: pd.DataFrame, recent: list[int], n: int) -> pd.DataFrame:
    """The circle and days with the highest score for each of a tile's cells."""
    cells = middles(tile)
    counts = in_circles(cells, tile, tile[["points", *RECENT]].to_numpy(float))
    observed, expected = counts[..., 1:], counts[..., :1] * np.array(recent) / n
    scores = score(observed, expected, n)
    rows = []
    for k, (y, x) in enumerate(cells.itertuples(index=False)):
        # The first of equal scores has the smaller radius, then fewer days.
        r, d = np.unravel_index(scores[:, k].argmax(), scores[:, k].shape)
        rows.append((y, x, RADII_KM[r], RECENT_DAYS[d], int(observed[r, k, d]), expected[r, k, d], scores[r, k, d]))
    return pd.DataFrame(rows, columns=["cell_y", "cell_x", "radius_km", "days", "observed", "expected", "score"])


def deal(rng: np.random.Generator, sizes: Iterable[int], ages: np.ndarray) -> Iterator[np.ndarray]:
    """Shuffle dates among groups of incidents: for each group, how many of each age it gets in every shuffle.

    ``ages`` (age, shuffle) counts the dates to give out; the groups take them all.
    """
    left = ages.copy()
    for size in sizes:
        need = np.full(left.shape[1], size)
        dealt = np.zeros_like(left)
        for age in range(len(left) - 1):
            dealt[age] = rng.hypergeometric(left[age], left[age + 1 :].sum(axis=0), need)
            need = need - dealt[age]
        dealt[-1] = need
        left -= dealt
        yield dealt


def highest_by_chance(tile: pd.DataFrame, city: list[tuple[int, int, int]], recent: list[int], n: int, shuffles: int) -> pd.DataFrame:
    """The highest score in a tile for each shuffle of the dates among all of the city's incidents.

    ``city`` lists all cells with their incidents. Dates are dealt to cells
    first and then within each cell, always from the same random numbers, so
    tiles that see the same cell see the same shuffle.
    """
    cells = middles(tile)
    if cells.empty:
        return pd.DataFrame({"shuffle": [], "score": []})
    ages = np.diff([0, *recent, n])
    near = dict(list(tile.sort_values(["latitude", "longtitude"]).groupby(["cell_y", "cell_x"])))
    observed = np.zeros((len(RADII_KM), len(cells), len(recent), shuffles))
    expected = in_circles(cells, tile, tile[["points"]].to_numpy(float)) * np.array(recent) / n
    dealt = deal(np.random.default_rng(SEED), [size for _, _, size in city], np.repeat(ages[:, None], shuffles, axis=1))
    for (y, x, _), of_cell in zip(city, dealt):
        if (locations := near.get((y, x))) is None:
            continue
        within = deal(np.random.default_rng([SEED, y % 2**32, x % 2**32]), locations["points"], of_cell)
        for at in range(0, len(locations), LOCATIONS_AT_ONCE):
            part = locations.iloc[at : at + LOCATIONS_AT_ONCE]
            counts = np.stack([np.cumsum(ages_here[:-1], axis=0) for ages_here in islice(within, len(part))])
            observed += in_circles(cells, part, counts.astype(float))
    highest = score(observed, expected[..., None], n).max(axis=(0, 1, 2))
    return pd.DataFrame({"shuffle": range(shuffles), "score": highest})


def emerging_hotspots(incidents: DataFrame, as_of: str, shuffles: int = SHUFFLES) -> DataFrame:
    """Grid cells around which incidents rose in the last days before ``as_of``, with the chance of such a rise.

    ``incidents`` has ``incident_num``, ``crime_date``, ``latitude`` and
    ``longtitude``; repeated rows count once, rows without a date or place
    don't count. Circles of 1 to 3 km around the middle of each cell with
    incidents are compared with the city's and the circle's own share over a
    year. A cell's best circle is reported if it scores 1 or more.
    ``p_value`` is the share of shuffles of the dates among the incidents in
    which the highest score anywhere is as high.

    Incidents are first counted per coordinate, so the scan's work and memory
    grow with the city's area and not with its incidents. Only the counts per
    cell pass through the driver. The year may hold up to a billion incidents,
    and the city must not lie at a pole or across the date line.
    """
    locations = incident_locations(incidents, as_of).checkpoint()
    totals = locations.groupBy("cell_y", "cell_x").agg(*[F.sum(x).alias(x) for x in ("points", *RECENT)]).orderBy("cell_y", "cell_x").collect()
    city = [(t.cell_y, t.cell_x, t.points) for t in totals]
    n, recent = sum(t.points for t in totals), [sum(t[name] for t in totals) for name in RECENT]
    tiles = by_tile(locations)
    found = tiles.applyInPandas(lambda tile: best_circles(tile, recent, n), FOUND).where("score >= 1")
    by_chance = tiles.applyInPandas(lambda tile: highest_by_chance(tile, city, recent, n, shuffles), "shuffle long, score double")
    highest = by_chance.groupBy("shuffle").agg(F.max("score").alias("score")).select(F.collect_list("score")).scalar()
    # Equal scores may differ in their last digits.
    as_high = F.size(F.filter("highest", lambda s: s >= c("score") - 1e-9))
    return found.withColumn("highest", highest).select(
        *[(c(cell) / 100).cast("decimal(10,2)").alias(name) for cell, name in (("cell_y", "cell_lat"), ("cell_x", "cell_lon"))],
        "radius_km",
        "days",
        "observed",
        "expected",
        "score",
        ((as_high + 1) / (shuffles + 1)).alias("p_value"),
    )
