"""Manually maintained reference lists that configure the jobs, loaded from files or built-in defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split
from pyspark.sql.types import StructType

from hashpulse.sources.schemas import SCHEMAS

# Default hashtags tracked by the trend job.
STARTER_TAGS = "#nba #NBAPlayoffs #SportsGambling #Nets #RallyTheValley"

# Default topics and their terms for the sentiment job, in priority order.
STARTER_TOPICS = {
    "NBA": "#NBA #RallyTheValley #Nets #ClipperNation #BelieveAtlanta #MileHighBasketball #Kawhi #Embiid #Young "
    "#Durant",
    "Technology": "#Technology #SpaceX #Tesla #DataScience #NASA #climatechange #tech #bitcoin #blockchain #amd",
    "Footbal": "#Footbal #EUROS2020 #UEFA #CopaAmerica #ChampionsLeague #UEL #Eriksen #Euro2021 #UCL #Ronaldo",
    "News": "#News #Covid19 #FreePalestine #Gaza #coronavirus #consumers #foryou #cnn #bbc",
    "Music": "#Music #HipHop #Rock #Rap #Punk #R&B #Drake #KendrickLamar #Stormzy #ToryLanez",
}


def starter_tags(spark: SparkSession) -> DataFrame:
    """Return ``STARTER_TAGS`` as a ``track_terms`` DataFrame."""
    return spark.createDataFrame(
        [(term,) for term in STARTER_TAGS.split()], SCHEMAS["track_terms"]
    )


def starter_topics(spark: SparkSession) -> DataFrame:
    """Return ``STARTER_TOPICS`` as a ``topics`` DataFrame."""
    ranked_topics = enumerate(STARTER_TOPICS.items(), start=1)
    rows = [
        (priority, topic, term)
        for priority, (topic, terms) in ranked_topics
        for term in terms.split()
    ]
    return spark.createDataFrame(rows, SCHEMAS["topics"])


def read_list(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the reference list ``name`` from a file, choosing the format by extension.

    A ``.csv`` file has a header. A ``.txt`` or ``.tsv`` file is headerless and tab-separated, the
    usual format for sentiment lexicons; its columns are read in schema order and extras are ignored.
    Any other path is read as Parquet. Malformed numbers raise an error.
    """
    if path.endswith(".csv"):
        return spark.read.csv(
            path, SCHEMAS[name], header=True, enforceSchema=False, mode="FAILFAST"
        )
    if path.endswith((".txt", ".tsv")):
        values = split("value", "\t")
        fields = StructType.fromDDL(SCHEMAS[name])
        columns = (
            values[index].cast(field.dataType).alias(field.name)
            for index, field in enumerate(fields)
        )
        return spark.read.text(path).filter(col("value") != "").select(*columns)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
