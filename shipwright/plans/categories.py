"""Category jobs: titles, decks, fitted level lists, one-hot ports, unseen levels,
survival breakdowns and the ticket-group jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwright.functions.text import extract_deck, extract_title, has_cabin
from shipwright.operators.encoders import level_list, one_hot_rows
from shipwright.operators.ordered import exact_median
from shipwright.operators.positions import level_codes
from shipwright.operators.skew import attach_group_count
from shipwright.plans.common import (DISTINCT_TEST_SQL, DISTINCT_TRAIN_SQL, SPLITS, TABLES,
                                     passengers, union_all)
from shipwright.sources.tables import TEST, TRAIN

_TITLE_ALT = "Mr|Mrs|Miss|Master|Don|Rev|Dr|Mme|Ms|Major|Lady|Sir|Mlle|Col|Capt|Countess|Jonkheer"


def _split_frames(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [passengers(spark, data_dir, t).withColumn("Split", F.lit(SPLITS[t])) for t in TABLES]


def extract_title_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's unanchored and anchored title."""
    return union_all([
        df.select("PassengerId", "Split", extract_title("Name").alias("Title"),
                  extract_title("Name", anchored=True).alias("TitleAnchored"))
        for df in _split_frames(spark, data_dir)])


EXTRACT_TITLE_SQL = f"""
WITH p AS (
  SELECT PassengerId, 'train' AS Split, Name FROM ({DISTINCT_TRAIN_SQL})
  UNION ALL SELECT PassengerId, 'test', Name FROM ({DISTINCT_TEST_SQL})
)
SELECT PassengerId, Split,
       nullif(regexp_extract(Name, '({_TITLE_ALT})', 1), '') AS Title,
       nullif(regexp_extract(Name, '(?:^|[^\\pL\\pN])(({_TITLE_ALT})\\.)', 2), '') AS TitleAnchored
FROM p
"""


def title_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per title in each table, under both extractions."""
    t = extract_title_rows(spark, data_dir)
    un = t.groupBy("Split", "Title").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("unanchored").alias("mode"), "Split", "Title", "n")
    an = t.groupBy("Split", "TitleAnchored").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("anchored").alias("mode"), "Split", F.col("TitleAnchored").alias("Title"), "n")
    return un.unionByName(an)


_TITLES_SQL = f"""
  SELECT 'train' AS Split, Survived, Name, Fare FROM ({DISTINCT_TRAIN_SQL})
  UNION ALL SELECT 'test', NULL, Name, Fare FROM ({DISTINCT_TEST_SQL})
"""
_U = f"nullif(regexp_extract(Name, '({_TITLE_ALT})', 1), '')"
_A = f"nullif(regexp_extract(Name, '(?:^|[^\\pL\\pN])(({_TITLE_ALT})\\.)', 2), '')"

TITLE_CENSUS_SQL = f"""
WITH p AS ({_TITLES_SQL})
SELECT 'unanchored' AS mode, Split, {_U} AS Title, count(*) AS n FROM p GROUP BY ALL
UNION ALL
SELECT 'anchored', Split, {_A}, count(*) FROM p GROUP BY ALL
"""


STREAM_TITLE_CENSUS_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL})
SELECT {_U} AS Title, count(*) AS n FROM p GROUP BY 1
"""


def extract_deck_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck letter ('U' without a cabin) and the cabin-known flag."""
    return union_all([
        df.select("PassengerId", "Split", extract_deck("Cabin").alias("Deck"),
                  has_cabin("Cabin").alias("HasCabin"))
        for df in _split_frames(spark, data_dir)])


EXTRACT_DECK_SQL = f"""
WITH p AS (
  SELECT PassengerId, 'train' AS Split, Cabin FROM ({DISTINCT_TRAIN_SQL})
  UNION ALL SELECT PassengerId, 'test', Cabin FROM ({DISTINCT_TEST_SQL})
)
SELECT PassengerId, Split,
       CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'U' ELSE substr(Cabin, 1, 1) END AS Deck,
       CAST(CASE WHEN Cabin IS NULL OR Cabin = '' THEN 0 ELSE 1 END AS INT) AS HasCabin
FROM p
"""


def category_values(df: DataFrame) -> DataFrame:
    """(PassengerId, column_name, value) of the nominal predictors: Title, Deck,
    Embarked and Sex; NULL and '' are not values."""
    items = [
        F.struct(F.lit("Title").alias("column_name"), extract_title("Name").alias("value")),
        F.struct(F.lit("Deck").alias("column_name"), extract_deck("Cabin").alias("value")),
        F.struct(F.lit("Embarked").alias("column_name"), F.nullif("Embarked", F.lit("")).alias("value")),
        F.struct(F.lit("Sex").alias("column_name"), F.nullif("Sex", F.lit("")).alias("value")),
    ]
    return df.select("PassengerId", F.explode(F.array(*items)).alias("m")) \
        .select("PassengerId", "m.*").filter(F.col("value").isNotNull())


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted level lists of Title, Deck, Embarked and Sex, coded from 1."""
    counts = category_values(passengers(spark, data_dir, TRAIN)) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return level_codes(counts, "value", "column_name").select(
        "column_name", F.col("value").alias("level"), F.col("code").cast("int").alias("code"), "n")


FACTOR_LEVELS_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}),
v AS (
  SELECT 'Title' AS column_name, {_U} AS level FROM p
  UNION ALL SELECT 'Deck', CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'U' ELSE substr(Cabin, 1, 1) END FROM p
  UNION ALL SELECT 'Embarked', nullif(Embarked, '') FROM p
  UNION ALL SELECT 'Sex', nullif(Sex, '') FROM p
), c AS (SELECT column_name, level, count(*) AS n FROM v WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INT) AS code, n
FROM c
"""


def one_hot_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port indicators in long form, levels fitted on labeled passengers."""
    levels = level_list(passengers(spark, data_dir, TRAIN), "Embarked")
    return union_all([one_hot_rows(df, "Embarked", levels, ["PassengerId", "Split"])
                      for df in _split_frames(spark, data_dir)])


ONE_HOT_PORT_SQL = f"""
WITH tr AS ({DISTINCT_TRAIN_SQL}),
lv AS (SELECT DISTINCT Embarked AS level FROM tr WHERE Embarked <> ''),
p AS (SELECT PassengerId, 'train' AS Split, Embarked FROM tr
      UNION ALL SELECT PassengerId, 'test', Embarked FROM ({DISTINCT_TEST_SQL}))
SELECT PassengerId, Split, 'Embarked' || level AS feature,
       CAST(CASE WHEN Embarked = level THEN 1 ELSE 0 END AS INT) AS indicator
FROM p, lv
"""


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of unlabeled passengers never shown by labeled passengers."""
    seen = category_values(passengers(spark, data_dir, TRAIN)).select("column_name", "value").distinct()
    counts = category_values(passengers(spark, data_dir, TEST)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.join(seen, ["column_name", "value"], "left_anti")


UNSEEN_LEVELS_SQL = f"""
WITH tr AS ({DISTINCT_TRAIN_SQL}), te AS ({DISTINCT_TEST_SQL}),
cv AS (
  SELECT 'train' AS s, 'Title' AS column_name, nullif(regexp_extract(Name, '({_TITLE_ALT})', 1), '') AS value FROM tr
  UNION ALL SELECT 'train', 'Deck', CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'U' ELSE substr(Cabin, 1, 1) END FROM tr
  UNION ALL SELECT 'train', 'Embarked', nullif(Embarked, '') FROM tr
  UNION ALL SELECT 'train', 'Sex', nullif(Sex, '') FROM tr
  UNION ALL SELECT 'test', 'Title', nullif(regexp_extract(Name, '({_TITLE_ALT})', 1), '') FROM te
  UNION ALL SELECT 'test', 'Deck', CASE WHEN Cabin IS NULL OR Cabin = '' THEN 'U' ELSE substr(Cabin, 1, 1) END FROM te
  UNION ALL SELECT 'test', 'Embarked', nullif(Embarked, '') FROM te
  UNION ALL SELECT 'test', 'Sex', nullif(Sex, '') FROM te
)
SELECT column_name, value, count(*) AS n FROM cv t
WHERE s = 'test' AND value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cv u WHERE u.s = 'train' AND u.column_name = t.column_name AND u.value = t.value)
GROUP BY ALL
"""


def survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival counts and rates by sex and class, values as stored."""
    return passengers(spark, data_dir, TRAIN).groupBy("Sex", "Pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Survived") == 1).cast("long").alias("survived"),
    ).withColumn("rate", F.col("survived") / F.col("n"))


SURVIVAL_BY_SEGMENT_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL})
SELECT Sex, Pclass, count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS survived,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM p GROUP BY Sex, Pclass
"""


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival counts and rates per title, under both extractions."""
    df = passengers(spark, data_dir, TRAIN).select(
        "Survived", extract_title("Name").alias("u"), extract_title("Name", anchored=True).alias("a"))
    items = F.array(F.struct(F.lit("unanchored").alias("mode"), F.col("u").alias("Title")),
                    F.struct(F.lit("anchored").alias("mode"), F.col("a").alias("Title")))
    return df.select("Survived", F.explode(items).alias("m")).select("m.mode", "m.Title", "Survived") \
        .groupBy("mode", "Title").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("Survived") == 1).cast("long").alias("survived")) \
        .withColumn("rate", F.col("survived") / F.col("n"))


SURVIVAL_BY_TITLE_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}),
t AS (SELECT 'unanchored' AS mode, {_U} AS Title, Survived FROM p
      UNION ALL SELECT 'anchored', {_A}, Survived FROM p)
SELECT mode, Title, count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS survived,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM t GROUP BY mode, Title
"""


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival counts and rates of labeled passengers per family size
    (SibSp + Parch + 1); passengers with an unknown count form the NULL group."""
    from shipwright.functions.numeric import family_size
    return passengers(spark, data_dir, TRAIN).groupBy(family_size("SibSp", "Parch").alias("FamilySize")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Survived") == 1).cast("long").alias("survived"),
    ).withColumn("rate", F.col("survived") / F.col("n"))


SURVIVAL_BY_FAMILY_SIZE_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL})
SELECT CAST(SibSp + Parch + 1 AS INT) AS FamilySize, count(*) AS n,
       count(*) FILTER (WHERE Survived = 1) AS survived, count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM p GROUP BY 1
"""


def median_age_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median known age per unanchored title, with known and missing counts."""
    df = passengers(spark, data_dir, TRAIN).select(
        extract_title("Name").alias("Title"),
        F.when(~F.isnan("Age"), F.col("Age")).alias("Age"))
    counts = df.groupBy("Title").agg(F.count("Age").alias("known"),
                                     F.count_if(F.col("Age").isNull()).cast("long").alias("missing"))
    med = exact_median(df.filter(F.col("Age").isNotNull()), ["Title"], "Age").drop("n")
    return counts.join(med, counts["Title"].eqNullSafe(med["Title"]), "left") \
        .select(counts["Title"], "known", "missing", "median")


MEDIAN_AGE_BY_TITLE_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}),
t AS (SELECT nullif(regexp_extract(Name, '({_TITLE_ALT})', 1), '') AS Title,
             CASE WHEN NOT isnan(Age) THEN Age END AS Age FROM p)
SELECT Title, count(Age) AS known, count(*) FILTER (WHERE Age IS NULL) AS missing,
       quantile_cont(Age, 0.5) AS median
FROM t GROUP BY Title
"""


def reorder_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title levels ordered by their passengers' mean fare, ascending."""
    df = passengers(spark, data_dir, TRAIN).select(extract_title("Name").alias("Title"), "Fare") \
        .filter(F.col("Title").isNotNull() & F.col("Fare").isNotNull() & ~F.isnan("Fare"))
    agg = df.groupBy("Title").agg(F.avg("Fare").alias("mean_fare"), F.count(F.lit(1)).alias("n"))
    level = F.row_number().over(Window.orderBy(F.col("mean_fare").asc(), F.col("Title").asc()))
    return agg.select("Title", "mean_fare", "n", level.cast("int").alias("level"))


REORDER_LEVELS_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}),
t AS (SELECT {_U} AS Title, Fare FROM p WHERE Fare IS NOT NULL AND NOT isnan(Fare)),
a AS (SELECT Title, avg(Fare) AS mean_fare, count(*) AS n FROM t WHERE Title IS NOT NULL GROUP BY Title)
SELECT Title, mean_fare, n, CAST(row_number() OVER (ORDER BY mean_fare, Title) AS INT) AS level FROM a
"""


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers in the same table sharing each passenger's exact ticket."""
    return union_all([
        attach_group_count(df.select("PassengerId", "Split", "Ticket"), ["Ticket"], "GroupSize")
        .select("PassengerId", "Split", "Ticket", "GroupSize")
        for df in _split_frames(spark, data_dir)])


GROUP_SIZE_SQL = f"""
WITH p AS (
  SELECT PassengerId, 'train' AS Split, Ticket FROM ({DISTINCT_TRAIN_SQL})
  UNION ALL SELECT PassengerId, 'test', Ticket FROM ({DISTINCT_TEST_SQL})
)
SELECT PassengerId, Split, Ticket, CAST(count(*) OVER (PARTITION BY Split, Ticket) AS INT) AS GroupSize FROM p
"""


def party_size_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket party sizes over both tables together; an id in both counts once,
    with its labeled row."""
    frames = [passengers(spark, data_dir, t).select("PassengerId", "Ticket", F.lit(i).alias("__prio"))
              for i, t in enumerate(TABLES)]
    both = frames[0].unionByName(frames[1]).groupBy("PassengerId") \
        .agg(F.min_by("Ticket", "__prio").alias("Ticket"))
    return attach_group_count(both, ["Ticket"], "PartySize").select("PassengerId", "Ticket", "PartySize")


PARTY_SIZE_COMBINED_SQL = f"""
WITH a AS (
  SELECT PassengerId, Ticket, 0 AS prio FROM ({DISTINCT_TRAIN_SQL})
  UNION ALL SELECT PassengerId, Ticket, 1 FROM ({DISTINCT_TEST_SQL})
), b AS (SELECT PassengerId, arg_min(Ticket, prio) AS Ticket FROM a GROUP BY PassengerId)
SELECT PassengerId, Ticket, CAST(count(*) OVER (PARTITION BY Ticket) AS INT) AS PartySize FROM b
"""


def ticket_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tickets, and passengers, travel in groups of each size."""
    sizes = passengers(spark, data_dir, TRAIN).groupBy("Ticket").agg(F.count(F.lit(1)).alias("g"))
    return sizes.groupBy(F.col("g").cast("int").alias("group_size")) \
        .agg(F.count(F.lit(1)).alias("tickets")) \
        .withColumn("passengers", F.col("group_size").cast("long") * F.col("tickets"))


TICKET_GROUP_PROFILE_SQL = f"""
WITH p AS ({DISTINCT_TRAIN_SQL}), s AS (SELECT Ticket, count(*) AS g FROM p GROUP BY Ticket)
SELECT CAST(g AS INT) AS group_size, count(*) AS tickets, CAST(g AS BIGINT) * count(*) AS passengers
FROM s GROUP BY g
"""
