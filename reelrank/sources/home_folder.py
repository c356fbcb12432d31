"""Writing ratings and catalog as the ``::`` text files that the service loads, and reading them back.

The format has no quoting, and the service stops at the first bad line. So a
record is written only if its line, parsed again, gives back what it was made
from: no ``::`` or line break inside a field, no missing number, no id beyond
32 bits, no title that ends in a colon. All others go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.fields import SEPARATOR
from reelrank.session import move_folder
from reelrank.sources.text import parse_movie_lines, parse_rating_lines, read_lines

RATINGS_FILE, PERSONAL_FILE, MOVIES_FILE = "ratings.dat", "personalRatings.txt", "movies.dat"
NO_GENRES = "(no genres listed)"

RATING_FIELDS = ("user_id", "movie_id", "rating", "rated_ts")


def _line(*fields: Column) -> Column:
    return F.concat_ws(SEPARATOR, *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])


def _write_records(df: DataFrame, line: Column, parse, fields: tuple[str, ...], name: str, out_dir: str) -> None:
    """Writes the lines that read back unchanged as file ``name`` and puts the other records into the quarantine.

    One pass parses each record once and writes it once. Rejected records leave
    it as JSON, beside the lines, and get their own types back in the quarantine.
    """
    spark = df.sparkSession
    given = df.select(F.struct(*df.columns).alias("record"), line.alias("value"))
    parsed = parse(given, keep=("record",))
    same = [F.col(f).eqNullSafe(F.col(f"record.{f}")) for f in fields]
    kept = F.col("reason").isNull() & ~F.col("value").rlike("[\\r\\n]")
    for s in same:
        kept &= s
    outcome = parsed.select("record", "value", kept.alias("written"))
    text = F.when(F.col("written"), F.col("value")).otherwise(F.to_json("record"))
    outcome.select(text.alias("value"), "written").write.partitionBy("written").text(f"{out_dir}/records/{name}")
    move_folder(spark, f"{out_dir}/records/{name}/written=true", f"{out_dir}/home/{name}")
    others = spark.read.schema(df.schema).json(f"{out_dir}/records/{name}")
    others.select(*df.columns).write.parquet(f"{out_dir}/quarantine/{name}")


def export_home_folder(ratings: DataFrame, personal: DataFrame, movies: DataFrame, out_dir: str) -> DataFrame:
    """Writes the three files into ``out_dir/home`` and returns what reading them gives.

    Records that the format cannot hold stay in ``out_dir/quarantine``, a table
    for each file. Repeated rows are kept. A null title is written empty.
    """
    films = movies.select("movie_id", F.coalesce("title", F.lit("")).alias("title"), "genres")
    genres = F.when(F.length("genres") > 0, F.col("genres")).otherwise(NO_GENRES)
    rating_line = _line(*map(F.col, RATING_FIELDS))
    files = {
        RATINGS_FILE: (ratings.select(*RATING_FIELDS), rating_line, parse_rating_lines, RATING_FIELDS),
        PERSONAL_FILE: (personal.select(*RATING_FIELDS), rating_line, parse_rating_lines, RATING_FIELDS),
        MOVIES_FILE: (films, _line(F.col("movie_id"), F.col("title"), genres), parse_movie_lines, ("movie_id", "title")),
    }
    for name, record in files.items():
        _write_records(*record, name, out_dir)
    return read_home_folder(ratings.sparkSession, f"{out_dir}/home")


def read_home_folder(spark: SparkSession, home_dir: str) -> DataFrame:
    """One row per line of the three files: ``file`` and the parsed fields, null where a file has no such field."""
    columns = {"user_id": "int", "movie_id": "int", "rating": "double", "rated_ts": "bigint", "title": "string"}

    def rows(name: str, parse) -> DataFrame:
        parsed = parse(read_lines(spark, f"{home_dir}/{name}"), keep=())
        return parsed.select(F.lit(name).alias("file"), *[(F.col(c) if c in parsed.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()])

    return rows(RATINGS_FILE, parse_rating_lines).unionByName(rows(PERSONAL_FILE, parse_rating_lines)).unionByName(rows(MOVIES_FILE, parse_movie_lines))
