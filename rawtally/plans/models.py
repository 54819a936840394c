"""Learned models over incidents and listings, trained with Spark ML.

Features are built with column expressions and hashed into sparse
vectors, so training and scoring stay distributed; nothing is collected to
the driver except the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawtally.functions import gender_labels, is_digits_int32, jtrim, packed_values, to_int32
from rawtally.operators.ranking import top_item_per_group
from rawtally.plans.incidents import field, killed_incidents, valid_date, weapon_lines
from rawtally.plans.listings import listings_current
from rawtally.sources.incidents import INCIDENT_POSITIONS as P
from rawtally.sources.listings import clean_price


def _holdout(id_col: str) -> F.Column:
    """Rows whose integer id is divisible by 5 are held out for evaluation."""
    return (F.col(id_col) % 5) == 0


def incident_features(lines: DataFrame) -> DataFrame:
    """Examples for the fatality model: one per accepted fatality-count line.

    `tokens` holds weapon types, genders, age bands, state and month as
    words for hashing; `nums` holds counts of guns, participants and ages.
    Kill counts, injuries, statuses and characteristics are never used.
    """
    none = F.array().cast("array<string>")
    ages = F.coalesce(F.filter(packed_values(jtrim(field(P["participant_age"]))), is_digits_int32), none)
    weapons = F.coalesce(F.transform(packed_values(jtrim(field(P["gun_type"]))), jtrim), none)
    genders = F.coalesce(gender_labels(jtrim(field(P["participant_gender"]))), none)
    date = valid_date(jtrim(field(P["date"])))
    tokens = F.concat(
        F.transform(weapons, lambda w: F.concat(F.lit("w="), w)),
        F.transform(genders, lambda g: F.concat(F.lit("g="), g)),
        F.transform(ages, lambda a: F.concat(F.lit("a="), F.least(F.floor(a.cast("int") / 10), F.lit(9)).cast("string"))),
        F.array(
            F.concat(F.lit("s="), F.col("state")),
            F.concat(F.lit("m="), F.coalesce(F.month(date).cast("string"), F.lit("?"))),
            F.concat(F.lit("ng="), F.least(F.size(weapons), F.lit(5)).cast("string")),
        ),
    )
    return killed_incidents(lines).select(
        "path",
        "offset",
        to_int32(jtrim(field(P["incident_id"]))).alias("incident_id"),
        (F.col("killed") >= 1).cast("int").alias("label"),
        tokens.alias("tokens"),
        F.size(weapons).cast("double").alias("n_guns"),
        F.size(genders).cast("double").alias("n_people"),
        F.size(ages).cast("double").alias("n_ages"),
    )


def fatal_incident_classifier(lines: DataFrame, num_features: int = 1 << 12) -> DataFrame:
    """Train a logistic model on lines whose id is not divisible by 5 and
    score the held-out lines with the probability of at least one death.

    The tokens come from small vocabularies (weapon types, states, months,
    age bands), so a few thousand hashed features keep collisions rare.
    """
    examples = incident_features(lines)
    train = examples.where(~_holdout("incident_id"))
    test = examples.where(_holdout("incident_id"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=num_features),
            VectorAssembler(inputCols=["hashed", "n_guns", "n_people", "n_ages"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select(
        "path", "offset", "label", vector_to_array("probability")[1].alias("score")
    )


def listing_features(lines: DataFrame) -> DataFrame:
    """One example per listing from its latest snapshot; `log_price` is NULL for prices of 0 or less."""
    current = listings_current(lines, with_details=True).withColumn("price", clean_price(F.col("price_text")))

    def num(c: str) -> F.Column:
        return jtrim(F.col(c)).try_cast("double")

    area = num("area_sqft")
    return current.where(F.col("price").isNotNull()).select(
        "listing_id",
        "price",
        F.when(F.col("price") > 0, F.log("price")).alias("log_price"),
        F.coalesce(num("bedrooms"), F.lit(0.0)).alias("bedrooms_n"),
        F.coalesce(num("bathrooms"), F.lit(0.0)).alias("bathrooms_n"),
        F.when(area > 0, F.log(area)).otherwise(F.lit(0.0)).alias("log_area"),
        (area.isNull() | (area <= 0)).cast("double").alias("area_missing"),
        F.array(F.concat(F.lit("s="), F.coalesce(F.upper(F.col("state")), F.lit("?")))).alias("tokens"),
    )


def listing_price_regressor(lines: DataFrame, num_features: int = 1 << 12) -> DataFrame:
    """Fit ln(price) on rooms, size and state for listings whose id is not
    divisible by 5 and predict the held-out listings' prices."""
    examples = listing_features(lines)
    train = examples.where(~_holdout("listing_id") & F.col("log_price").isNotNull())
    test = examples.where(_holdout("listing_id"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=num_features),
            VectorAssembler(
                inputCols=["hashed", "bedrooms_n", "bathrooms_n", "log_area", "area_missing"], outputCol="features"
            ),
            LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.05, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(test).select("listing_id", "price", F.exp("prediction").alias("predicted_price"))


def weapon_type_imputation(lines: DataFrame) -> DataFrame:
    """Replace each 'Unknown' weapon mention with the type most often named in
    similar incidents: same state and same number of guns, else same state,
    else all incidents.

    Lines and mentions are those of the weapon count.  Known mentions are
    counted per (state, gun count) and per state; the most common type per
    group is kept, and each 'Unknown' mention looks up its group, falling
    back to the wider ones.  Every lookup table has one row per group.
    """
    mentions = weapon_lines(lines).select(
        "path",
        "offset",
        "state",
        F.least(F.size("weapons"), F.lit(5)).alias("n_guns"),
        F.posexplode("weapons").alias("position", "weapon_type"),
    )
    known = mentions.where(F.col("weapon_type") != "Unknown")
    by_state_guns = top_item_per_group(
        known.groupBy("state", "n_guns", "weapon_type").agg(F.count(F.lit(1)).alias("n")),
        ["state", "n_guns"],
        "weapon_type",
        "n",
    ).select("state", "n_guns", F.col("weapon_type").alias("_t1"))
    by_state = top_item_per_group(
        known.groupBy("state", "weapon_type").agg(F.count(F.lit(1)).alias("n")), ["state"], "weapon_type", "n"
    ).select("state", F.col("weapon_type").alias("_t2"))
    overall = top_item_per_group(
        known.groupBy("weapon_type").agg(F.count(F.lit(1)).alias("n")).withColumn("_all", F.lit(1)),
        ["_all"],
        "weapon_type",
        "n",
    ).select("_all", F.col("weapon_type").alias("_t3"))
    unknown = mentions.where(F.col("weapon_type") == "Unknown").withColumn("_all", F.lit(1))
    # `overall` has at most one row (one group), so broadcasting it is safe.
    joined = (
        unknown.join(by_state_guns, ["state", "n_guns"], "left")
        .join(by_state, ["state"], "left")
        .join(F.broadcast(overall), ["_all"], "left")
    )
    return joined.select(
        "path",
        "offset",
        "state",
        F.col("position").cast("int").alias("position"),
        F.coalesce("_t1", "_t2", "_t3").alias("imputed_type"),
        F.when(F.col("_t1").isNotNull(), F.lit("state_and_gun_count"))
        .when(F.col("_t2").isNotNull(), F.lit("state"))
        .otherwise(F.lit("overall"))
        .alias("basis"),
    )

