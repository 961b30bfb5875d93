"""The catalogue for its readers: one nested document per show, and dashboard totals with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.functions.columns import year_or_unknown
from lakeshow.operators.storage import Lakehouse
from lakeshow.plans.silver import SILVER_CAST_SQL, SILVER_EPISODES_SQL, SILVER_SHOWS_SQL, silver_cast, silver_episodes, silver_shows
from lakeshow.sources.landed import CAST, EPISODES, SHOWS, read_raw

DIMENSIONS = ["air_year", "language", "type", "genre"]


def show_documents(shows: DataFrame, episodes: DataFrame, cast: DataFrame) -> DataFrame:
    """One row per show with its genres, seasons and distinct credits as sorted arrays, empty where it has none.

    Seasons are counted and credits made distinct before they are gathered, so that a task only ever
    gathers what one document holds. NULLs sort first, texts by code point."""
    def gathered(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
        return rows.groupBy("show_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))

    seasons = episodes.where("show_id is not null").groupBy("show_id", "season").agg(F.count(F.lit(1)).alias("episodes"))
    credits = cast.where("show_id is not null").select("show_id", "person_id", "person_name", "character_name").distinct()
    documents = shows.groupBy("show_id", "show_name", "language", "status").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    return documents.join(gathered(seasons, ["season", "episodes"], "seasons"), "show_id", "left").join(
        gathered(credits, ["person_id", "person_name", "character_name"], "credits"), "show_id", "left").select(
        *documents.columns, F.coalesce("seasons", F.array()).alias("seasons"), F.coalesce("credits", F.array()).alias("credits"))


def publish_json(rows: DataFrame, path: str) -> DataFrame:
    """Write each row as one JSON object, NULL fields included, to a new folder, and return what a reader finds there."""
    rows.write.option("ignoreNullFields", "false").json(path)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def build_publish_show_documents(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Publish the documents of all shows in a folder of their own beside the gold tables."""
    lake = lake or Lakehouse(spark)
    documents = show_documents(silver_shows(read_raw(spark, data_dir, SHOWS)), silver_episodes(read_raw(spark, data_dir, EPISODES)),
                               silver_cast(read_raw(spark, data_dir, CAST)))
    return publish_json(documents, lake.new_path("gold", "show_documents"))


def catalogue_cube(shows: DataFrame, episodes: DataFrame, cast: DataFrame) -> DataFrame:
    """Episodes, minutes, distinct shows and distinct people for every subset of DIMENSIONS.

    Episodes are first summed per show and year. As each belongs to one show, these sums add up in every
    subset, and only the subsets with a genre see a show once for each of its genres."""
    cells = episodes.groupBy("show_id", year_or_unknown("airdate").alias("air_year")).agg(
        F.count(F.lit(1)).alias("episodes"), F.coalesce(F.sum("runtime"), F.lit(0)).alias("minutes"))
    about = shows.groupBy("show_id", "language", "type").agg(F.collect_set(F.struct("genre")).alias("genres"))
    no_genre = F.array(F.struct(F.lit(None).cast("string").alias("genre")))
    cells = cells.join(about, "show_id", "left").withColumn("genres", F.coalesce("genres", no_genre))
    people = cells.join(cast.select("show_id", "person_id").where("person_id is not null").distinct(), "show_id")

    subsets = [[d for i, d in enumerate(DIMENSIONS[:3]) if n >> i & 1] for n in range(8)]
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]).alias("grouped_by")
    none = F.lit(0).cast("bigint")

    def totals(rows: DataFrame, *measures: F.Column) -> DataFrame:
        plain = rows.withColumn("genre", F.lit(None).cast("string")).groupingSets([[F.col(d) for d in s] for s in subsets], *DIMENSIONS)
        split = rows.select("*", F.inline("genres")).groupingSets([[F.col(d) for d in [*s, "genre"]] for s in subsets], *DIMENSIONS)
        return plain.agg(named, *measures).unionByName(split.agg(named, *measures))

    counted = totals(cells, F.sum("episodes").alias("episodes"), F.sum("minutes").alias("minutes"), F.count_distinct("show_id").alias("shows"))
    credited = totals(people, F.count_distinct("person_id").alias("people"))
    both = counted.withColumn("people", none).unionByName(credited.withColumns({"episodes": none, "minutes": none, "shows": none}))
    # Without any episode even the grand total has no row of its own to report.
    return both.groupBy("grouped_by", *DIMENSIONS).agg(*[F.coalesce(F.sum(m), none).alias(m) for m in ("episodes", "minutes", "shows", "people")])


def build_catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_cube(silver_shows(read_raw(spark, data_dir, SHOWS)), silver_episodes(read_raw(spark, data_dir, EPISODES)),
                          silver_cast(read_raw(spark, data_dir, CAST)))


_SILVER = f"WITH silver_shows AS ({SILVER_SHOWS_SQL}), silver_episodes AS ({SILVER_EPISODES_SQL}), silver_cast AS ({SILVER_CAST_SQL})"

SHOW_DOCUMENTS_SQL = f"""{_SILVER},
seasons AS (SELECT show_id, list({{'season': season, 'episodes': n}} ORDER BY season NULLS FIRST) AS seasons
            FROM (SELECT show_id, season, count(*) AS n FROM silver_episodes GROUP BY ALL) GROUP BY show_id),
credits AS (SELECT show_id, list({{'person_id': person_id, 'person_name': person_name, 'character_name': character_name}}
                                 ORDER BY person_id NULLS FIRST, person_name NULLS FIRST, character_name NULLS FIRST) AS credits
            FROM (SELECT DISTINCT show_id, person_id, person_name, character_name FROM silver_cast) GROUP BY show_id)
SELECT show_id, show_name, language, status, coalesce(list(genre ORDER BY genre) FILTER (WHERE genre IS NOT NULL), []) AS genres,
       coalesce(any_value(seasons), []) AS seasons, coalesce(any_value(credits), []) AS credits
FROM silver_shows LEFT JOIN seasons USING (show_id) LEFT JOIN credits USING (show_id)
GROUP BY show_id, show_name, language, status
"""

CATALOGUE_CUBE_SQL = rf"""{_SILVER},
parts AS (SELECT *, regexp_extract(trim(airdate, ' '), '^(\d{{4}})(?:-(\d{{1,2}})(?:-(\d{{1,2}}))?)?$', ['y', 'm', 'd']) AS p FROM silver_episodes),
dated AS (SELECT e.show_id, episode_id, e.runtime, s.language, s.type, s.genre,
                 CAST(coalesce(year(try_strptime(CASE WHEN p.y <> '' THEN p.y || '-' || lpad(coalesce(nullif(p.m, ''), '1'), 2, '0') || '-'
                      || lpad(coalesce(nullif(p.d, ''), '1'), 2, '0') END, '%Y-%m-%d')), 9999) AS INTEGER) AS air_year
          FROM parts e LEFT JOIN silver_shows s USING (show_id)),
keyed AS (SELECT concat_ws(',', CASE WHEN grouping(air_year) = 0 THEN 'air_year' END, CASE WHEN grouping(language) = 0 THEN 'language' END,
                           CASE WHEN grouping(type) = 0 THEN 'type' END, CASE WHEN grouping(genre) = 0 THEN 'genre' END) AS grouped_by,
                 air_year, language, type, genre, list(DISTINCT {{'e': episode_id, 'm': runtime}}) AS eps, list(DISTINCT show_id) AS show_ids
          FROM dated GROUP BY CUBE (air_year, language, type, genre)),
credited AS (SELECT grouped_by, air_year, language, type, genre, count(DISTINCT person_id) AS people
             FROM (SELECT *, unnest(show_ids) AS show_id FROM keyed) JOIN silver_cast USING (show_id) GROUP BY ALL)
SELECT k.grouped_by, k.air_year, k.language, k.type, k.genre, len(eps) AS episodes,
       CAST(coalesce(list_sum(list_transform(eps, lambda x: x.m)), 0) AS BIGINT) AS minutes,
       len(list_filter(show_ids, lambda x: x IS NOT NULL)) AS shows, coalesce(people, 0) AS people
FROM keyed k LEFT JOIN credited c ON k.grouped_by = c.grouped_by AND k.air_year IS NOT DISTINCT FROM c.air_year
  AND k.language IS NOT DISTINCT FROM c.language AND k.type IS NOT DISTINCT FROM c.type AND k.genre IS NOT DISTINCT FROM c.genre
"""
