"""How good drivers are apart from their cars.

Every entry has a share: the part of the field that it finished ahead of. The model explains
shares by a mean, a number per driver and a number per constructor and season, with a
penalty on large numbers, and fits all races at once by least squares. Drivers that
changed teams tie the teams together.

The fit runs on one row per driver and team season. For given driver numbers the best team
numbers and mean have a formula, so only the drivers remain unknown; conjugate gradients
find them. A step is two joins and grouped sums, and only its scalars reach the driver
program. The penalty bounds the error by the residual, which decides when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.reports import results_with_season
from paddock.session import stored
from paddock.sources.tables import read_feed_table

PENALTY = 10.0
TOLERANCE = 1e-4  # largest error of a driver's number
MAX_STEPS = 1000

TEAM = ["constructorId", "season"]


def entry_shares(results: DataFrame, races: DataFrame) -> DataFrame:
    """Latest results with ``share``, the part of the other entries that finished behind."""
    entries = results_with_season(results, races).select("raceId", "driverId", *TEAM, "positionOrder").dropna()
    race = Window.partitionBy("raceId")
    field, ahead_or_level = F.count("*").over(race), F.count("*").over(race.orderBy("positionOrder"))
    level = F.count("*").over(Window.partitionBy("raceId", "positionOrder"))
    behind = F.col("field") - F.col("ahead_or_level") + (F.col("level") - 1) / 2
    return (entries.withColumns({"field": field, "ahead_or_level": ahead_or_level, "level": level})
            .where("field > 1").select("driverId", *TEAM, (behind / (F.col("field") - 1)).alias("share")))


def _best_teams(pairs: DataFrame) -> tuple[DataFrame, float]:
    """Team numbers and mean that fit ``rest``, the sum that each driver leaves to explain."""
    teams = stored(pairs.groupBy(*TEAM).agg(F.sum("n").alias("team_n"), F.sum("rest").alias("team_rest")), "teams")
    weight = PENALTY / (F.col("team_n") + PENALTY)
    sums = teams.agg(F.sum(weight * F.col("team_rest")), F.sum(weight * F.col("team_n"))).first()
    mean = (sums[0] or 0.0) / (sums[1] or 1.0)
    number = (F.col("team_rest") - mean * F.col("team_n")) / (F.col("team_n") + PENALTY)
    return teams.select(*TEAM, number.alias("team")), mean


def _unexplained(pairs: DataFrame) -> tuple[DataFrame, float]:
    """Per driver, what of ``rest`` the best teams and mean leave; and that mean."""
    teams, mean = _best_teams(pairs)
    left = F.col("rest") - F.col("n") * (F.col("team") + mean)
    return pairs.join(teams, TEAM).groupBy("driverId").agg(F.sum(left).alias("left")), mean


def driver_skill(results: DataFrame, races: DataFrame) -> DataFrame:
    """``driverId``, ``entries`` and ``expected_share``, the share it would reach in an average car."""
    pairs = stored(entry_shares(results, races).groupBy("driverId", *TEAM)
                   .agg(F.count("*").alias("n"), F.sum("share").alias("total")), "pairs")
    start, _ = _unexplained(pairs.withColumn("rest", F.col("total")))
    zero = F.lit(0.0)
    state = stored(start.select("driverId", zero.alias("skill"), F.col("left").alias("r"), F.col("left").alias("p")), "state")
    size = state.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0
    for _ in range(MAX_STEPS):
        if size ** 0.5 <= TOLERANCE * PENALTY:
            break
        moved, _ = _unexplained(pairs.join(state.select("driverId", "p"), "driverId")
                                .withColumn("rest", F.col("n") * F.col("p")))
        # The change of each driver's equation when all numbers move along p.
        stepped = stored(state.join(moved, "driverId").withColumn("q", F.col("left") + PENALTY * F.col("p")), "step")
        length = size / stepped.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        stepped = stepped.withColumns({"skill": F.col("skill") + length * F.col("p"), "r": F.col("r") - length * F.col("q")})
        before, size = size, stepped.agg(F.sum(F.col("r") * F.col("r"))).first()[0]
        state = stored(stepped.select("driverId", "skill", "r", (F.col("r") + size / before * F.col("p")).alias("p")), "state")
    else:
        raise ArithmeticError("driver numbers did not settle")
    fitted = pairs.join(state.select("driverId", "skill"), "driverId")
    _, mean = _best_teams(fitted.withColumn("rest", F.col("total") - F.col("n") * F.col("skill")))
    return fitted.groupBy("driverId").agg(F.sum("n").alias("entries"), (F.first("skill") + mean).alias("expected_share"))


def run_driver_skill(spark: SparkSession, d: str) -> DataFrame:
    return driver_skill(read_feed_table(spark, d, "results"), read_feed_table(spark, d, "races"))
