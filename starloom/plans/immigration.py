"""The arrivals analytics model: a fact table, three side tables, five code tables.

Arrival records are loaded unchanged into a 28-column fact bound by position
to its declared schema, laid out by month and sorted by year.  Demographics,
airport codes and monthly city temperatures load into declared tables; the
code tables come from the label program (:mod:`starloom.sources.labels`).

Code tables are bounded by the size of a label program (hundreds of rows),
so joins against them broadcast them after a size check; every report
aggregates the fact first and joins labels to the (small) aggregate.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import broadcast_if_small
from starloom.operators.loads import layout_dist_sort
from starloom.operators.quality import QualityError, profile_columns
from starloom.operators.tables import TableStore, table_store
from starloom.session import ensure_conf, read_input
from starloom.sources.labels import CODE_ROWS_CTE_SQL as _CODES
from starloom.sources.labels import (
    CODE_TABLE_MARKERS,
    LABEL_COLUMNS,
    NUMERIC_CODE_TABLES,
    code_rows_or_fail,
    code_table,
)

log = logging.getLogger(__name__)

#: The label program whose code tables the model uses.
CURRENT_LABELS = "labels/arrival_labels_2025.sas"
#: The earlier revision, for revision comparisons.
PREVIOUS_LABELS = "labels/arrival_labels_2023.sas"

#: Declared schema of the arrivals fact, in position order.
FACT_DDL = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, arrdate double, "
    "i94mode double, i94addr string, depdate double, i94bir double, i94visa double, count double, dtadfile string, "
    "visapost string, occup string, entdepa string, entdepd string, entdepu string, matflag string, biryear double, "
    "dtaddto string, gender string, insnum string, airline string, admnum double, fltno string, visatype string"
)
#: Declared text lengths of the fact (CHAR(n)), checked rather than padded.
FACT_LENGTHS = [
    ("i94port", 3), ("visapost", 3), ("occup", 3), ("entdepa", 1), ("entdepd", 1), ("entdepu", 1), ("matflag", 1),
    ("gender", 1),
]
DEMOGRAPHICS_DDL = (
    "city string, state string, median_age double, male_population int, female_population int, "
    "total_population int, number_of_veterans int, foreign_born int, average_household_size double, "
    "state_code string, race string, count int"
)
AIRPORTS_DDL = (
    "ident string, type string, name string, elevation_ft double, continent string, iso_country string, "
    "iso_region string, municipality string, gps_code string, iata_code string, local_code string, coordinates string"
)
TEMPERATURE_DDL = (
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string, "
    "Latitude string, Longitude string"
)


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def bind_by_position(df: DataFrame, ddl: str) -> DataFrame:
    """Bind columns by position to a declared schema and cast to its types."""
    schema = _schema(ddl)
    if len(df.columns) != len(schema.fields):
        raise QualityError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    renamed = df.toDF(*schema.names)
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def code_text(num: Column) -> Column:
    """A numeric code as text, without a fraction when it is whole ('761')."""
    return F.when(num == F.floor(num), num.cast("bigint").cast("string")).otherwise(num.cast("string"))


# -- inputs -------------------------------------------------------------------


def arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    return read_input(spark, source_dir, "arrivals")


def label_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    return read_input(spark, source_dir, "label_files")


def code_rows(spark: SparkSession, source_dir: str, path: str | None = CURRENT_LABELS) -> DataFrame:
    """Parsed code rows of one label program (all programs when ``path`` is None)."""
    programs = label_programs(spark, source_dir)
    if path is not None:
        programs = programs.where(F.col("path") == path)
    return code_rows_or_fail(programs)


def lookup_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five code tables as lookups: first label per code, broadcast after a size check.

    The label program is a few small files, so each lookup re-parses it
    rather than pinning a cached copy in the session.
    """
    rows = code_rows(spark, source_dir)
    return {t: broadcast_if_small(code_table(rows, t, first_only=True)) for _, t in CODE_TABLE_MARKERS}


# -- declared-table loads -----------------------------------------------------


def fact_from(raw: DataFrame) -> DataFrame:
    return bind_by_position(raw, FACT_DDL)


def temperatures_from(raw: DataFrame) -> DataFrame:
    """Temperatures with ``dt`` parsed as a DATE; an unparseable date fails the load."""
    parsed = raw.withColumn("__dt", F.try_to_date(F.col("dt"), "yyyy-MM-dd"))
    bad = parsed.where(F.col("dt").isNotNull() & F.col("__dt").isNull()).select("dt").limit(5).collect()
    if bad:
        raise QualityError(f"world_temperature load failed: dates do not parse: {[r[0] for r in bad]}")
    return bind_by_position(parsed.drop("dt").withColumnRenamed("__dt", "dt").select("dt", *raw.columns[1:]), TEMPERATURE_DDL)


def load_fact(store: TableStore, raw: DataFrame) -> DataFrame:
    """Replace the fact, co-located by month and sorted by year within files."""
    store.replace("immigration", layout_dist_sort(fact_from(raw), "i94mon", "i94yr", spread="cicid"))
    return store.read("immigration").select(*_schema(FACT_DDL).names)


def load_declared(store: TableStore, name: str, df: DataFrame, ddl: str) -> DataFrame:
    store.replace(name, bind_by_position(df, ddl))
    return store.read(name).select(*_schema(ddl).names)


def arrivals_fact_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return load_fact(table_store(spark, target_dir, "arrivals-model"), arrivals(spark, source_dir))


def city_demographics_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    store = table_store(spark, target_dir, "arrivals-model")
    return load_declared(store, "us_cities_demographics", read_input(spark, source_dir, "city_demographics"), DEMOGRAPHICS_DDL)


def airport_codes_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    store = table_store(spark, target_dir, "arrivals-model")
    return load_declared(store, "airport_codes", read_input(spark, source_dir, "airport_codes"), AIRPORTS_DDL)


def world_temperature_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    store = table_store(spark, target_dir, "arrivals-model")
    store.replace("world_temperature", temperatures_from(read_input(spark, source_dir, "city_temperatures")))
    return store.read("world_temperature").select(*_schema(TEMPERATURE_DDL).names)


# -- code tables --------------------------------------------------------------


def write_code_tables(store: TableStore, rows: DataFrame) -> None:
    for _, table in CODE_TABLE_MARKERS:
        store.replace(table, code_table(rows, table))


def code_tables_extract(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Code rows of every label program; the current program's five tables are replaced."""
    rows = code_rows(spark, source_dir, None)
    write_code_tables(table_store(spark, target_dir, "arrivals-model"), rows.where(F.col("path") == CURRENT_LABELS))
    return rows.select("path", "table_name", "code", "code_num", "label")


def code_table_report(rows: DataFrame) -> DataFrame:
    """NULL codes per code table, all five always present, in one aggregation."""
    names = [t for _, t in CODE_TABLE_MARKERS]
    typed_null = F.when(F.col("table_name").isin(*NUMERIC_CODE_TABLES), F.col("code_num").isNull()).otherwise(
        F.col("code").isNull()
    )
    counts = rows.groupBy("table_name").agg(F.count_if(typed_null).alias("null_codes"))
    all_tables = rows.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
    return all_tables.join(F.broadcast(counts), "table_name", "left").select(
        "table_name",
        F.coalesce("null_codes", F.lit(0)).cast("bigint").alias("null_codes"),
        (F.coalesce("null_codes", F.lit(0)) == 0).alias("passed"),
    )


def check_code_tables(rows: DataFrame) -> DataFrame:
    """Run every code-table check, then fail once listing all failed tables."""
    report = code_table_report(rows)
    result = report.collect()
    failed = [r["table_name"] for r in result if not r["passed"]]
    if failed:
        log.error("code table checks: %s", [tuple(r) for r in result])
        raise QualityError(f"code table checks failed: {', '.join(sorted(failed))}")
    return rows.sparkSession.createDataFrame(result, report.schema)


def code_table_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_code_tables(code_rows(spark, source_dir))


def code_table_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes added, removed or relabelled between two label-program revisions."""
    rows = code_rows(spark, source_dir, None).where(F.col("path").isin(PREVIOUS_LABELS, CURRENT_LABELS))
    firsts = rows.groupBy("path", "table_name", "code").agg(F.min_by("label", "line_pos").alias("label"))
    old = firsts.where(F.col("path") == PREVIOUS_LABELS).select("table_name", "code", F.col("label").alias("old_label"))
    new = firsts.where(F.col("path") == CURRENT_LABELS).select("table_name", "code", F.col("label").alias("new_label"))
    both = old.join(new, ["table_name", "code"], "full_outer")
    change = (
        F.when(F.col("old_label").isNull(), "added")
        .when(F.col("new_label").isNull(), "removed")
        .when(F.col("old_label") != F.col("new_label"), "changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "table_name", "code", "old_label", "new_label", "change"
    )


# -- decoding and reports ------------------------------------------------------


def decode(fact: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Resolve the six coded columns; NULL or unknown codes give NULL labels."""

    def label(table: str, column: str, alias: str) -> DataFrame:
        lk = lookups[table].select(F.col("code").alias(f"__{alias}"), F.col(LABEL_COLUMNS[table]).alias(alias))
        return lk

    out = fact.select("cicid", "i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa")
    pairs = [
        ("i94cit_res", "i94cit", "citizenship"),
        ("i94cit_res", "i94res", "residence"),
        ("i94port", "i94port", "port"),
        ("i94mode", "i94mode", "mode"),
        ("i94addr", "i94addr", "state"),
        ("i94visa", "i94visa", "visa_category"),
    ]
    for table, column, alias in pairs:
        out = out.join(label(table, column, alias), F.col(column) == F.col(f"__{alias}"), "left").drop(f"__{alias}")
    return out.select("cicid", "citizenship", "residence", "port", "mode", "state", "visa_category")


def decode_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode(arrivals(spark, source_dir), lookup_tables(spark, source_dir))


def arrivals_by_port_month(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = arrivals(spark, source_dir).groupBy("i94port", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    ports = lookup_tables(spark, source_dir)["i94port"]
    return counts.join(ports, counts.i94port == ports.code, "left").select(
        F.col("i94port").alias("port_code"), F.col("i94mon").cast("int").alias("month"), "port", "arrivals"
    )


def state_summary(demographics: DataFrame) -> DataFrame:
    """Per state: figures summed over cities, each city counted once."""
    figures = ["total_population", "foreign_born", "number_of_veterans", "median_age"]
    cities = demographics.groupBy(strip_ws("city").alias("__city"), "state_code").agg(
        *[F.max(c).alias(c) for c in figures], F.min("state").alias("__state")
    )
    per_state = cities.groupBy("state_code").agg(
        F.min("__state").alias("state"),
        F.count(F.lit(1)).alias("cities"),
        F.sum("total_population").cast("bigint").alias("total_population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.sum("number_of_veterans").cast("bigint").alias("number_of_veterans"),
        F.avg("median_age").alias("avg_median_age"),
    )
    races = demographics.distinct().groupBy("state_code").agg(F.sum("count").cast("bigint").alias("race_count"))
    return per_state.join(races, "state_code", "left").select(
        "state_code", "state", "cities", "total_population", "foreign_born", "number_of_veterans", "avg_median_age",
        "race_count",
    )


def state_demographics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    return state_summary(read_input(spark, source_dir, "city_demographics"))


def arrivals_by_state_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = (
        arrivals(spark, source_dir).where(F.col("i94addr").isNotNull()).groupBy("i94addr").agg(F.count(F.lit(1)).alias("arrivals"))
    )
    states = lookup_tables(spark, source_dir)["i94addr"]
    summary = state_demographics_summary(spark, source_dir).select("state_code", "total_population", "foreign_born")
    joined = counts.join(states, counts.i94addr == states.code, "left").join(
        summary, counts.i94addr == summary.state_code, "left"
    )
    share = F.when(
        F.col("total_population").isNotNull() & F.col("foreign_born").isNotNull() & (F.col("total_population") != 0),
        F.col("foreign_born") / F.col("total_population"),
    )
    return joined.select(
        F.col("i94addr").alias("state_code"),
        F.col("addr").alias("state_name"),
        "arrivals",
        "total_population",
        "foreign_born",
        share.alias("foreign_born_share"),
    )


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    a = arrivals(spark, source_dir)
    stay = F.col("depdate") - F.col("arrdate")
    valid = F.col("depdate") >= F.col("arrdate")
    return a.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("depdate").alias("with_departure"),
        F.count_if(valid).alias("valid_stays"),
        F.avg(F.when(valid, stay)).alias("avg_stay_days"),
        F.max(F.when(valid, stay)).alias("max_stay_days"),
        F.count_if(F.col("depdate") < F.col("arrdate")).alias("invalid_stays"),
    )


#: Accuracy of approximate percentiles: relative rank error at most 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def stay_length_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of valid stays per visa category.

    ``percentile_approx`` keeps a mergeable sketch per group, so a group of
    any size costs bounded memory; the rank error is below 1/10000 of n.
    """
    a = arrivals(spark, source_dir).where(F.col("depdate") >= F.col("arrdate"))
    q = F.percentile_approx(F.col("depdate") - F.col("arrdate"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return a.groupBy("i94visa").agg(F.count(F.lit(1)).alias("stays"), q.alias("__q")).select(
        "i94visa", "stays", F.col("__q")[0].alias("p50_days"), F.col("__q")[1].alias("p90_days")
    )


def visa_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    v = F.col("i94visa")
    counts = arrivals(spark, source_dir).groupBy("i94cit").agg(
        F.count_if(v == 1).alias("business"),
        F.count_if(v == 2).alias("pleasure"),
        F.count_if(v == 3).alias("student"),
        F.count_if(v.isNull() | ~v.isin(1, 2, 3)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )
    countries = lookup_tables(spark, source_dir)["i94cit_res"]
    return counts.join(countries, counts.i94cit == countries.code, "left").select(
        "i94cit", "country", "business", "pleasure", "student", "other", "total"
    )


def age_group(age: Column) -> Column:
    """Age band of an age in years; a fraction counts toward the lower bound."""
    years = F.floor(age)
    return (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(years <= 17, "0-17")
        .when(years <= 34, "18-34")
        .when(years <= 54, "35-54")
        .when(years <= 74, "55-74")
        .otherwise("75+")
    )


def arrival_age_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    a = arrivals(spark, source_dir)
    return a.groupBy("i94visa", age_group(F.col("i94bir")).alias("age_group")).agg(F.count(F.lit(1)).alias("arrivals"))


def country_yearly(temps: DataFrame) -> DataFrame:
    rows = temps.where(F.col("AverageTemperature").isNotNull())
    return rows.groupBy(
        F.upper(strip_ws("Country")).alias("country"), F.year(F.to_date("dt", "yyyy-MM-dd")).alias("year")
    ).agg(
        F.avg("AverageTemperature").alias("avg_temperature"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("City", "Latitude", "Longitude").alias("cities"),
    )


def country_temperature_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    return country_yearly(read_input(spark, source_dir, "city_temperatures"))


def airports_by_region_type(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_conf(spark)
    airports = read_input(spark, source_dir, "airport_codes")
    return airports.groupBy("iso_country", "iso_region", "type").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count("iata_code").alias("with_iata"),
        F.avg("elevation_ft").alias("avg_elevation_ft"),
        F.max("elevation_ft").alias("max_elevation_ft"),
    )


def arrivals_by_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per citizenship country against the country's mean city temperature.

    Both sides are aggregated before they meet: arrivals per code, then per
    label; temperatures per normalised country name.
    """
    per_code = arrivals(spark, source_dir).groupBy("i94cit").agg(F.count(F.lit(1)).alias("arrivals"))
    countries = lookup_tables(spark, source_dir)["i94cit_res"]
    per_country = per_code.join(countries, per_code.i94cit == countries.code, "inner").groupBy("country").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals")
    )
    temps = read_input(spark, source_dir, "city_temperatures").where(F.col("AverageTemperature").isNotNull())
    per_name = temps.groupBy(F.upper(strip_ws("Country")).alias("__key")).agg(
        F.count(F.lit(1)).alias("temperature_rows"), F.avg("AverageTemperature").alias("avg_temperature")
    )
    joined = per_country.join(per_name, F.upper(strip_ws("country")) == F.col("__key"), "left")
    return joined.select(
        "country", "arrivals", F.coalesce("temperature_rows", F.lit(0)).cast("bigint").alias("temperature_rows"), "avg_temperature"
    )


#: Coded columns and the code table each references: (source table, column, code table).
CODE_REFERENCES = [
    ("arrivals", "i94cit", "i94cit_res"),
    ("arrivals", "i94res", "i94cit_res"),
    ("arrivals", "i94port", "i94port"),
    ("arrivals", "i94mode", "i94mode"),
    ("arrivals", "i94addr", "i94addr"),
    ("arrivals", "i94visa", "i94visa"),
    ("city_demographics", "state_code", "i94addr"),
]


def orphan_codes(sources: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Codes used by a source column that are absent from the referenced code table.

    Each source is scanned once: its coded columns are stacked into
    ``(source_column, code)`` rows and counted before meeting the code tables.
    """
    out = None
    for table, df in sources.items():
        refs = [(c, t) for s, c, t in CODE_REFERENCES if s == table]
        stacked = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f"{table}.{c}").alias("source_column"),
                            F.lit(t).alias("table_name"),
                            F.col(c).cast("double").alias("num") if t in NUMERIC_CODE_TABLES else F.lit(None).cast("double").alias("num"),
                            F.lit(None).cast("string").alias("text") if t in NUMERIC_CODE_TABLES else F.col(c).alias("text"),
                        )
                        for c, t in refs
                    ]
                )
            ).alias("__r")
        ).select("__r.*")
        counted = stacked.where(F.col("num").isNotNull() | F.col("text").isNotNull()).groupBy(
            "source_column", "table_name", "num", "text"
        ).agg(F.count(F.lit(1)).alias("rows"))
        out = counted if out is None else out.unionByName(counted)
    numeric = F.col("table_name").isin(*NUMERIC_CODE_TABLES)
    codes = rows.select(
        "table_name", F.when(numeric, F.col("code_num")).alias("num"), F.when(~numeric, F.col("code")).alias("text")
    ).distinct().alias("codes")
    # One join for numbers and texts, so that the counts are made in one pass over the sources.
    used = out.alias("used")
    same = reduce(and_, [F.col(f"used.{c}").eqNullSafe(F.col(f"codes.{c}")) for c in ("table_name", "num", "text")])
    return used.join(F.broadcast(codes), same, "left_anti").select(
        "source_column", F.coalesce(code_text(F.col("num")), F.col("text")).alias("code"), "rows"
    )


def arrivals_orphan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = {"arrivals": arrivals(spark, source_dir), "city_demographics": read_input(spark, source_dir, "city_demographics")}
    return orphan_codes(sources, code_rows(spark, source_dir))


#: Value rules of the arrivals model; a rule over a NULL value passes.
ARRIVAL_RULES = [
    ("age_non_negative", "i94bir >= 0"),
    ("departure_not_before_arrival", "depdate >= arrdate"),
    ("month_in_range", "i94mon BETWEEN 1 AND 12"),
    ("count_positive", "count > 0"),
    ("birth_year_consistent", "biryear + i94bir = i94yr"),
]


def rule_violations(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Rows for which each rule is false, all rules evaluated in one scan."""
    agg = df.agg(*[F.count_if(~F.expr(pred)).alias(name) for name, pred in rules])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violations)").select(
        "rule", F.col("violations").cast("bigint")
    )


def arrivals_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return rule_violations(arrivals(spark, source_dir), ARRIVAL_RULES)


def length_report(df: DataFrame, limits: list[tuple[str, int]]) -> DataFrame:
    """Per column: declared length, rows over it and the longest value, in one scan."""
    aggs = []
    for c, n in limits:
        aggs += [F.count_if(F.length(c) > n).alias(f"{c}__over"), F.max(F.length(c)).alias(f"{c}__max")]
    agg = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {n}, `{c}__over`, `{c}__max`" for c, n in limits)
    return agg.selectExpr(f"stack({len(limits)}, {stack}) AS (column_name, max_allowed, over_limit, max_length)").select(
        "column_name", F.col("max_allowed").cast("int"), F.col("over_limit").cast("bigint"), F.col("max_length").cast("int")
    )


def arrivals_length_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return length_report(arrivals(spark, source_dir), FACT_LENGTHS)


def arrivals_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_columns(arrivals(spark, source_dir))



def arrivals_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port of entry, matched to airports whose IATA code is the port code.

    Both sides are aggregated to one row per code before they meet, so the
    dominant port is one row on each side of the join.
    """
    per_port = (
        arrivals(spark, source_dir)
        .where(F.col("i94port").isNotNull())
        .groupBy("i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    airports = read_input(spark, source_dir, "airport_codes").where(F.col("iata_code").isNotNull())
    per_code = airports.groupBy("iata_code").agg(
        F.count(F.lit(1)).alias("airports"),
        F.max("elevation_ft").alias("max_elevation_ft"),
        F.count_distinct("iso_region").alias("regions"),
    )
    joined = per_port.join(per_code, per_port.i94port == per_code.iata_code, "left")
    return joined.select(
        F.col("i94port").alias("port_code"),
        "arrivals",
        F.coalesce("airports", F.lit(0)).cast("bigint").alias("airports"),
        "max_elevation_ft",
        F.coalesce("regions", F.lit(0)).cast("bigint").alias("regions"),
    )


# -- month slices and the manifest load ---------------------------------------


def backfill_months(store: TableStore, raw: DataFrame, months: list[float]) -> None:
    """Replace the fact's rows of the listed months; other months keep theirs.

    One segment replaces all listed months, published only when complete,
    so a stop leaves the previous contents and a rerun gives the same table.
    """
    fact = fact_from(raw).where(F.col("i94mon").isin(*months))
    store.replace_slices("immigration", layout_dist_sort(fact, "i94mon", "i94yr", spread="cicid"), "i94mon", list(months))


def month_report(store: TableStore, months: list[float]) -> DataFrame:
    spark = store.spark
    listed = spark.createDataFrame([(float(m),) for m in months], "i94mon double")
    counts = store.read("immigration").groupBy(F.col("i94mon").cast("double").alias("i94mon")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return listed.join(counts, "i94mon", "left").select(
        F.col("i94mon").cast("int").alias("month"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def arrivals_month_backfill(
    spark: SparkSession, source_dir: str, months: list[float] | None = None, target_dir: str | None = None
) -> DataFrame:
    """Load the listed months (all months present by default) into the month-sliced fact."""
    raw = arrivals(spark, source_dir)
    if months is None:
        months = sorted(r[0] for r in raw.select("i94mon").distinct().collect() if r[0] is not None)
    store = table_store(spark, target_dir, "arrivals-model")
    backfill_months(store, raw, months)
    return month_report(store, months)


def default_manifest() -> list[dict]:
    """The model's load manifest: one entry per target table."""
    entries = [
        {"table": "immigration", "kind": "fact", "source": "arrivals"},
        {"table": "us_cities_demographics", "kind": "declared", "source": "city_demographics", "ddl": DEMOGRAPHICS_DDL},
        {"table": "airport_codes", "kind": "declared", "source": "airport_codes", "ddl": AIRPORTS_DDL},
        {"table": "world_temperature", "kind": "temperature", "source": "city_temperatures"},
    ]
    entries += [{"table": t, "kind": "labels", "source": "label_files", "path": CURRENT_LABELS, "marker": m} for m, t in CODE_TABLE_MARKERS]
    return entries


def load_manifest(
    spark: SparkSession, source_dir: str, store: TableStore, entries: list[dict], raise_on_failure: bool = False
) -> DataFrame:
    """Load every manifest entry independently, then check the code tables.

    An entry that fails is logged (its error type only, never connection
    options) and leaves its table's previous content; the others still load.
    Returns the row count of each listed table after the load; with
    ``raise_on_failure`` a failed entry fails the run after the report is built.
    """
    failures = []
    rows_cache: dict[str, DataFrame] = {}
    for entry in entries:
        table = entry["table"]
        try:
            kind = entry["kind"]
            if kind == "fact":
                load_fact(store, read_input(spark, source_dir, entry["source"]))
            elif kind == "declared":
                load_declared(store, table, read_input(spark, source_dir, entry["source"]), entry["ddl"])
            elif kind == "temperature":
                store.replace(table, temperatures_from(read_input(spark, source_dir, entry["source"])))
            elif kind == "labels":
                key = entry["path"]
                if key not in rows_cache:
                    programs = read_input(spark, source_dir, entry["source"]).where(F.col("path") == key)
                    rows_cache[key] = code_rows_or_fail(programs).cache()
                store.replace(table, code_table(rows_cache[key], table))
            else:
                raise ValueError(f"unknown manifest entry kind {kind!r}")
        except Exception as err:
            log.error("load of %s failed: %s", table, type(err).__name__)
            failures.append(table)
    counts = []
    for entry in entries:
        table = entry["table"]
        n = store.read(table).count() if store.exists(table) else 0
        counts.append((table, n))
    report = spark.createDataFrame(counts, "table_name string, row_count bigint")
    for cached in rows_cache.values():
        cached.unpersist()
    # The stored tables are checked, whether or not this run could load them.
    stored = [
        store.read(t).toDF("code", "label").select(
            F.lit(t).alias("table_name"), F.col("code").cast("string"), F.col("code").try_cast("double").alias("code_num")
        )
        for _, t in CODE_TABLE_MARKERS
        if store.exists(t)
    ]
    failed = f"manifest entries failed: {', '.join(failures)}"
    if stored:
        try:
            check_code_tables(reduce(DataFrame.unionByName, stored))
        except QualityError as err:
            raise QualityError(f"{err}; {failed}" if failures else str(err)) from err
    if failures and raise_on_failure:
        raise QualityError(failed)
    return report


def immigration_model_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    store = table_store(spark, target_dir, "arrivals-model")
    return load_manifest(spark, source_dir, store, default_manifest(), raise_on_failure=True)


# -- reference SQL (DuckDB, over the raw tables) used to test these jobs ------



_CODE_LOOKUPS = f"""{_CODES},
num_labels AS (
    SELECT table_name, code_num AS code, arg_min(label, line_pos) AS label FROM code_rows
    WHERE path = '{CURRENT_LABELS}' AND table_name IN ('i94cit_res', 'i94mode', 'i94visa') GROUP BY table_name, code_num
),
text_labels AS (
    SELECT table_name, code, arg_min(label, line_pos) AS label FROM code_rows
    WHERE path = '{CURRENT_LABELS}' AND table_name NOT IN ('i94cit_res', 'i94mode', 'i94visa') GROUP BY table_name, code
)"""
_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"

ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH {_CODE_LOOKUPS},
counts AS (SELECT i94port, i94mon, count(*) AS arrivals FROM arrivals GROUP BY i94port, i94mon)
SELECT c.i94port AS port_code, CAST(trunc(c.i94mon) AS INTEGER) AS month, t.label AS port, c.arrivals
FROM counts c LEFT JOIN text_labels t ON t.table_name = 'i94port' AND t.code = c.i94port
"""

STATE_DEMOGRAPHICS_SUMMARY_SQL = f"""
WITH cities AS (
    SELECT {_TRIM.format('city')} AS c, state_code, max(total_population) AS tp, max(foreign_born) AS fb,
           max(number_of_veterans) AS nv, max(median_age) AS ma, min(state) AS st
    FROM city_demographics GROUP BY 1, 2
), per_state AS (
    SELECT state_code, min(st) AS state, count(*) AS cities, CAST(sum(tp) AS BIGINT) AS total_population,
           CAST(sum(fb) AS BIGINT) AS foreign_born, CAST(sum(nv) AS BIGINT) AS number_of_veterans,
           avg(ma) AS avg_median_age
    FROM cities GROUP BY state_code
), races AS (
    SELECT state_code, CAST(sum(count) AS BIGINT) AS race_count FROM (SELECT DISTINCT * FROM city_demographics)
    GROUP BY state_code
)
SELECT p.state_code, state, cities, total_population, foreign_born, number_of_veterans, avg_median_age, race_count
FROM per_state p LEFT JOIN races r ON p.state_code = r.state_code
"""

ARRIVALS_BY_STATE_DEMOGRAPHICS_SQL = f"""
WITH {_CODE_LOOKUPS},
summary AS ({STATE_DEMOGRAPHICS_SUMMARY_SQL}),
counts AS (SELECT i94addr, count(*) AS arrivals FROM arrivals WHERE i94addr IS NOT NULL GROUP BY i94addr)
SELECT c.i94addr AS state_code, t.label AS state_name, c.arrivals, s.total_population, s.foreign_born,
       CASE WHEN s.total_population <> 0 THEN CAST(s.foreign_born AS DOUBLE) / s.total_population END
           AS foreign_born_share
FROM counts c
LEFT JOIN text_labels t ON t.table_name = 'i94addr' AND t.code = c.i94addr
LEFT JOIN summary s ON s.state_code = c.i94addr
"""

STAY_LENGTH_BY_VISA_SQL = """
SELECT visatype, count(*) AS arrivals, count(depdate) AS with_departure,
       count(*) FILTER (WHERE depdate >= arrdate) AS valid_stays,
       avg(CASE WHEN depdate >= arrdate THEN depdate - arrdate END) AS avg_stay_days,
       max(CASE WHEN depdate >= arrdate THEN depdate - arrdate END) AS max_stay_days,
       count(*) FILTER (WHERE depdate < arrdate) AS invalid_stays
FROM arrivals GROUP BY visatype
"""

VISA_MIX_BY_COUNTRY_SQL = f"""
WITH {_CODE_LOOKUPS},
counts AS (
    SELECT i94cit, count(*) FILTER (WHERE i94visa = 1) AS business, count(*) FILTER (WHERE i94visa = 2) AS pleasure,
           count(*) FILTER (WHERE i94visa = 3) AS student,
           count(*) FILTER (WHERE i94visa IS NULL OR i94visa NOT IN (1, 2, 3)) AS other, count(*) AS total
    FROM arrivals GROUP BY i94cit
)
SELECT c.i94cit, n.label AS country, business, pleasure, student, other, total
FROM counts c LEFT JOIN num_labels n ON n.table_name = 'i94cit_res' AND n.code = c.i94cit
"""

ARRIVAL_AGE_GROUPS_SQL = """
SELECT i94visa,
       CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown' WHEN floor(i94bir) <= 17 THEN '0-17'
            WHEN floor(i94bir) <= 34 THEN '18-34' WHEN floor(i94bir) <= 54 THEN '35-54'
            WHEN floor(i94bir) <= 74 THEN '55-74' ELSE '75+' END AS age_group,
       count(*) AS arrivals
FROM arrivals GROUP BY 1, 2
"""

COUNTRY_TEMPERATURE_YEARLY_SQL = f"""
SELECT upper({_TRIM.format('Country')}) AS country, CAST(year(CAST(dt AS DATE)) AS INTEGER) AS year,
       avg(AverageTemperature) AS avg_temperature, count(*) AS readings,
       count(DISTINCT (City, Latitude, Longitude)) AS cities
FROM city_temperatures WHERE AverageTemperature IS NOT NULL GROUP BY 1, 2
"""

AIRPORTS_BY_REGION_TYPE_SQL = """
SELECT iso_country, iso_region, type, count(*) AS airports, count(iata_code) AS with_iata,
       avg(elevation_ft) AS avg_elevation_ft, max(elevation_ft) AS max_elevation_ft
FROM airport_codes GROUP BY 1, 2, 3
"""

CODE_TABLES_EXTRACT_SQL = f"WITH {_CODES}\nSELECT path, table_name, code, code_num, label FROM code_rows"

CODE_TABLE_CHECKS_SQL = f"""
WITH {_CODES},
names(table_name) AS (VALUES ('i94cit_res'), ('i94port'), ('i94mode'), ('i94addr'), ('i94visa')),
nulls AS (
    SELECT table_name,
           count(*) FILTER (WHERE CASE WHEN table_name IN ('i94cit_res', 'i94mode', 'i94visa')
                                       THEN code_num IS NULL ELSE code IS NULL END) AS n
    FROM code_rows WHERE path = '{CURRENT_LABELS}' GROUP BY table_name
)
SELECT names.table_name, CAST(coalesce(n, 0) AS BIGINT) AS null_codes, coalesce(n, 0) = 0 AS passed
FROM names LEFT JOIN nulls USING (table_name)
"""

CODE_TABLE_REVISION_DIFF_SQL = f"""
WITH {_CODES},
firsts AS (
    SELECT path, table_name, code, arg_min(label, line_pos) AS label FROM code_rows
    WHERE path IN ('{PREVIOUS_LABELS}', '{CURRENT_LABELS}') GROUP BY path, table_name, code
),
old AS (SELECT table_name, code, label AS old_label FROM firsts WHERE path = '{PREVIOUS_LABELS}'),
new AS (SELECT table_name, code, label AS new_label FROM firsts WHERE path = '{CURRENT_LABELS}')
SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.code, n.code) AS code, old_label, new_label,
       CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL OUTER JOIN new n ON o.table_name = n.table_name AND o.code = n.code
WHERE o.code IS NULL OR n.code IS NULL OR old_label <> new_label
"""

DECODE_ARRIVALS_SQL = f"""
WITH {_CODE_LOOKUPS}
SELECT a.cicid, c1.label AS citizenship, c2.label AS residence, p.label AS port, m.label AS mode,
       s.label AS state, v.label AS visa_category
FROM arrivals a
LEFT JOIN num_labels c1 ON c1.table_name = 'i94cit_res' AND c1.code = a.i94cit
LEFT JOIN num_labels c2 ON c2.table_name = 'i94cit_res' AND c2.code = a.i94res
LEFT JOIN text_labels p ON p.table_name = 'i94port' AND p.code = a.i94port
LEFT JOIN num_labels m ON m.table_name = 'i94mode' AND m.code = a.i94mode
LEFT JOIN text_labels s ON s.table_name = 'i94addr' AND s.code = a.i94addr
LEFT JOIN num_labels v ON v.table_name = 'i94visa' AND v.code = a.i94visa
"""

ARRIVALS_BY_CLIMATE_SQL = f"""
WITH {_CODE_LOOKUPS},
per_code AS (SELECT i94cit, count(*) AS n FROM arrivals GROUP BY i94cit),
per_country AS (
    SELECT l.label AS country, sum(n) AS arrivals FROM per_code
    JOIN num_labels l ON l.table_name = 'i94cit_res' AND l.code = per_code.i94cit GROUP BY l.label
),
temps AS (
    SELECT upper({_TRIM.format('Country')}) AS k, count(*) AS temperature_rows, avg(AverageTemperature) AS avg_temperature
    FROM city_temperatures WHERE AverageTemperature IS NOT NULL GROUP BY 1
)
SELECT country, CAST(arrivals AS BIGINT) AS arrivals, CAST(coalesce(temperature_rows, 0) AS BIGINT) AS temperature_rows,
       avg_temperature
FROM per_country LEFT JOIN temps ON upper({_TRIM.format('country')}) = temps.k
"""

ARRIVALS_ORPHAN_CODES_SQL = f"""
WITH {_CODES},
cur AS (SELECT * FROM code_rows WHERE path = '{CURRENT_LABELS}'),
refs AS (
    SELECT 'arrivals.i94cit' AS source_column, 'i94cit_res' AS table_name, i94cit AS num, NULL::VARCHAR AS text FROM arrivals
    UNION ALL SELECT 'arrivals.i94res', 'i94cit_res', i94res, NULL FROM arrivals
    UNION ALL SELECT 'arrivals.i94port', 'i94port', NULL, i94port FROM arrivals
    UNION ALL SELECT 'arrivals.i94mode', 'i94mode', i94mode, NULL FROM arrivals
    UNION ALL SELECT 'arrivals.i94addr', 'i94addr', NULL, i94addr FROM arrivals
    UNION ALL SELECT 'arrivals.i94visa', 'i94visa', i94visa, NULL FROM arrivals
    UNION ALL SELECT 'city_demographics.state_code', 'i94addr', NULL, state_code FROM city_demographics
)
SELECT source_column,
       CASE WHEN num IS NOT NULL THEN
           CASE WHEN num = floor(num) THEN CAST(CAST(num AS BIGINT) AS VARCHAR) ELSE CAST(num AS VARCHAR) END
       ELSE text END AS code,
       count(*) AS rows
FROM refs r
WHERE (num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.table_name = r.table_name AND c.code_num = r.num))
   OR (text IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.table_name = r.table_name AND c.code = r.text))
GROUP BY 1, 2
"""

ARRIVALS_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE NOT ({pred})) AS violations FROM arrivals"
    for name, pred in ARRIVAL_RULES
)

ARRIVALS_LENGTH_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {n} AS max_allowed, count(*) FILTER (WHERE length({c}) > {n}) AS over_limit, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM arrivals"
    for c, n in FACT_LENGTHS
)


def _profile_sql() -> str:
    fields = [part.strip().split(" ") for part in FACT_DDL.split(",")]
    return "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, count(\"{name}\") AS non_null, "
        f"count(*) - count(\"{name}\") AS nulls FROM arrivals"
        for i, (name, kind) in enumerate(fields)
    )


ARRIVALS_COLUMN_PROFILE_SQL = _profile_sql()

ARRIVALS_FACT_LOAD_SQL = "SELECT * FROM arrivals"
CITY_DEMOGRAPHICS_LOAD_SQL = "SELECT * FROM city_demographics"
AIRPORT_CODES_LOAD_SQL = "SELECT * FROM airport_codes"
WORLD_TEMPERATURE_LOAD_SQL = """
SELECT CAST(dt AS DATE) AS dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude
FROM city_temperatures
"""

ARRIVALS_MONTH_BACKFILL_SQL = """
SELECT CAST(trunc(i94mon) AS INTEGER) AS month, count(*) AS rows FROM arrivals WHERE i94mon IS NOT NULL GROUP BY i94mon
"""

IMMIGRATION_MODEL_LOAD_SQL = f"""
WITH {_CODES},
codes AS (SELECT table_name, count(*) AS n FROM code_rows WHERE path = '{CURRENT_LABELS}' GROUP BY table_name)
SELECT 'immigration' AS table_name, count(*) AS row_count FROM arrivals
UNION ALL SELECT 'us_cities_demographics', count(*) FROM city_demographics
UNION ALL SELECT 'airport_codes', count(*) FROM airport_codes
UNION ALL SELECT 'world_temperature', count(*) FROM city_temperatures
UNION ALL SELECT table_name, n FROM codes
"""

ARRIVALS_BY_AIRPORT_SQL = """
WITH per_port AS (SELECT i94port, count(*) AS arrivals FROM arrivals WHERE i94port IS NOT NULL GROUP BY i94port),
per_code AS (
    SELECT iata_code, count(*) AS airports, max(elevation_ft) AS max_elevation_ft, count(DISTINCT iso_region) AS regions
    FROM airport_codes WHERE iata_code IS NOT NULL GROUP BY iata_code
)
SELECT i94port AS port_code, arrivals, coalesce(airports, 0) AS airports, max_elevation_ft, coalesce(regions, 0) AS regions
FROM per_port LEFT JOIN per_code ON per_port.i94port = per_code.iata_code
"""
