"""Analyses over the published views: summaries, rankings, shares and series.

Inputs are view DataFrames (already aggregated, so small) or the
de-duplicated comparison table; parameters are plain Python values.  One-row
summaries are global aggregates; several of them are combined on a constant
key, never with a cartesian product of large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.functions.formatting import format_label
from atlasflow.functions.numbers import clip_lower, log_scale, round_half_even, safe_ratio
from atlasflow.functions.tags import extract_tags, match_any_tag
from atlasflow.functions.text import shorten


def combine_rows(parts: Sequence[DataFrame]) -> DataFrame:
    """Side-by-side combination of one-row DataFrames (constant-key joins)."""
    out = parts[0].withColumn("_one", F.lit(1))
    for p in parts[1:]:
        out = out.join(F.broadcast(p.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def _pct(part, whole) -> F.Column:
    return safe_ratio(part, whole, 0.0) * 100


# -- headline and motives ------------------------------------------------------

def headline_indicators(motives_view: DataFrame, origins_view: DataFrame, comparison_view: DataFrame, risks_view: DataFrame, impacts_view: DataFrame) -> DataFrame:
    """Five headline numbers; an empty view gives 0."""
    return combine_rows([
        motives_view.agg(F.coalesce(F.sum("total_migrations"), F.lit(0)).cast("long").alias("migrations")),
        origins_view.agg(F.count_distinct("origin_country").cast("long").alias("origin_countries")),
        comparison_view.agg(F.count(F.lit(1)).cast("long").alias("comparison_rows")),
        risks_view.agg(F.coalesce(F.sum("cases"), F.lit(0)).cast("long").alias("risk_cases")),
        impacts_view.agg(F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("impact_records")),
    ])


def motive_summary(motives_view: DataFrame) -> DataFrame:
    """Total, leading motive and category with shares, distinct counts; no row for an empty view."""
    top = motives_view.agg(
        F.sum("total_migrations").cast("long").alias("total"),
        F.min_by(F.struct("motive", "total_migrations"),
                 F.struct(-F.col("total_migrations"), F.col("category"), F.col("motive"))).alias("_top"),
        F.count_distinct("motive").alias("motives"),
        F.count_distinct("category").alias("categories"),
        F.count(F.lit(1)).alias("_rows"))
    cats = motives_view.groupBy("category").agg(F.sum("total_migrations").alias("_cat_total"))
    lead = cats.agg(F.min_by(F.struct("category", "_cat_total"),
                             F.struct(-F.col("_cat_total"), F.col("category"))).alias("_lead"))
    both = combine_rows([top, lead]).where(F.col("_rows") > 0)
    return both.select(
        "total",
        F.col("_top.motive").alias("top_motive"),
        _pct(F.col("_top.total_migrations"), F.col("total")).alias("top_motive_pct"),
        F.col("_lead.category").alias("lead_category"),
        _pct(F.col("_lead._cat_total"), F.col("total")).alias("lead_category_pct"),
        F.col("motives").cast("long"), F.col("categories").cast("long"))


def motives_ranked(motives_view: DataFrame, category: str = "All", ascending: bool = False) -> DataFrame:
    """Motives of one category (or all) with share of the shown total and a label."""
    rows = motives_view if category == "All" else motives_view.where(F.col("category") == category)
    shown = rows.agg(F.sum("total_migrations").alias("_shown"))
    df = combine_rows([rows, shown])
    pct = round_half_even(_pct(F.col("total_migrations"), F.col("_shown")), 1)
    order = F.col("total_migrations").asc() if ascending else F.col("total_migrations").desc()
    # The view holds one row per catalog motive: a bounded, small input.
    pos = F.row_number().over(Window.orderBy(order, F.col("motive"), F.col("category")))
    return df.select(pos.cast("int").alias("position"), "category", "motive", "total_migrations",
                     pct.alias("pct")).withColumn(
        "label", format_label(F.col("total_migrations"), F.col("pct"))).orderBy("position")


# -- comparison (best figure per country and year) ---------------------------------

def best_figure_per_year(comparison_view: DataFrame) -> DataFrame:
    """The largest figure per (country, year); a partial aggregate, safe under skew."""
    rows = comparison_view.where(F.col("year").isNotNull() & F.col("total_migrants").isNotNull())
    best = F.max_by(F.struct("total_migrants", "world_percentage", "source"),
                    F.struct(F.col("total_migrants"), F.col("source"), F.col("world_percentage")))
    return rows.groupBy("destination_country", "year").agg(best.alias("_b")).select(
        "destination_country", "year", F.col("_b.total_migrants").alias("total_migrants"),
        F.col("_b.world_percentage").alias("world_percentage"), F.col("_b.source").alias("source"))


def focus_overview(best: DataFrame, focus: str = C.HOME_NAME) -> DataFrame:
    is_focus = F.col("destination_country") == focus
    positive = is_focus & (F.col("total_migrants") > 0)
    stats = best.agg(
        F.min("year").alias("year_min"), F.max("year").alias("year_max"),
        F.count_distinct("destination_country").alias("countries"),
        F.max(F.when(positive, F.col("year"))).alias("_latest_pos"),
        F.coalesce(F.sum(F.when(positive, F.col("total_migrants"))), F.lit(0)).cast("long").alias("focus_cumulative"))
    stats = stats.withColumn("default_year", F.coalesce("_latest_pos", "year_max"))
    year_rows = best.select(F.col("year").alias("default_year"),
                            F.when(is_focus, F.col("total_migrants")).alias("_f"), "total_migrants")
    per_year = year_rows.groupBy("default_year").agg(F.sum("_f").alias("_focus"),
                                                     F.sum("total_migrants").alias("_all"))
    joined = stats.join(F.broadcast(per_year), "default_year", "left")
    share = F.when(F.col("_focus").isNull() | (F.coalesce(F.col("_all"), F.lit(0)) == 0), F.lit(0.0)).otherwise(
        F.col("_focus") / F.col("_all") * 100)
    return joined.select(F.col("year_min").cast("int"), F.col("year_max").cast("int"),
                         F.col("countries").cast("long"), F.col("default_year").cast("int"),
                         share.cast("double").alias("focus_share"), "focus_cumulative")


def _year_param(best: DataFrame, year: int | None, focus: str) -> DataFrame:
    if year is not None:
        return best.sparkSession.createDataFrame([(year,)], "_year INT")
    return focus_overview(best, focus).select(F.col("default_year").alias("_year"))


def focus_snapshot(best: DataFrame, focus: str = C.HOME_NAME, year: int | None = None) -> DataFrame:
    chosen = _year_param(best, year, focus)
    rows = best.join(F.broadcast(chosen), best["year"] == chosen["_year"], "left_semi")
    # One year's rows: bounded by the number of countries.
    w_all = Window.partitionBy("year")
    ranked = rows.select(
        "year", "destination_country", "total_migrants",
        F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_migrants"), "destination_country")).alias("rank"),
        F.count(F.lit(1)).over(w_all).alias("field"),
        F.sum("total_migrants").over(w_all).alias("_sum"))
    hit = ranked.where((F.col("destination_country") == focus) & (F.col("total_migrants") > 0))
    return hit.select(F.col("year").cast("int"), F.col("rank").cast("int"), F.col("field").cast("long"),
                      F.col("total_migrants").cast("long").alias("value"),
                      _pct(F.col("total_migrants"), F.col("_sum")).alias("share"))


def top_peers(best: DataFrame, focus: str = C.HOME_NAME, k: int = 3) -> DataFrame:
    totals = (best.where(F.col("destination_country") != focus)
                  .groupBy("destination_country").agg(F.sum("total_migrants").cast("long").alias("total")))
    top = totals.orderBy(F.desc("total"), "destination_country").limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc("total"), "destination_country"))
    return top.select(pos.cast("int").alias("position"), "destination_country", "total")


def _span(best: DataFrame, y0: int | None, y1: int | None) -> DataFrame:
    b = best.agg(F.min("year").alias("_min"), F.max("year").alias("_max"))
    return b.select(F.coalesce(F.lit(y0).cast("int"), F.col("_min")).alias("_y0"),
                    F.coalesce(F.lit(y1).cast("int"), F.col("_max")).alias("_y1"))


def _in_span(df: DataFrame, span: DataFrame) -> DataFrame:
    j = df.withColumn("_one", F.lit(1)).join(F.broadcast(span.withColumn("_one", F.lit(1))), "_one")
    return j.where(F.col("year").between(F.col("_y0"), F.col("_y1"))).drop("_one", "_y0", "_y1")


def peer_series(best: DataFrame, focus: str = C.HOME_NAME, peers: Sequence[str] | None = None,
                y0: int | None = None, y1: int | None = None) -> DataFrame:
    spark = best.sparkSession
    if peers is not None and len(peers) == 0:
        return best.select("destination_country", "year", "total_migrants").where(F.lit(False))
    if peers is None:
        chosen = top_peers(best, focus).select("destination_country")
    else:
        chosen = spark.createDataFrame([(p,) for p in peers], "destination_country STRING")
    chosen = chosen.unionByName(spark.createDataFrame([(focus,)], "destination_country STRING")).distinct()
    rows = best.join(F.broadcast(chosen), "destination_country", "left_semi")
    return _in_span(rows, _span(best, y0, y1)).select("destination_country", "year", "total_migrants")


def year_leaders(best: DataFrame, year: int | None = None, n: int = 10, focus: str = C.HOME_NAME) -> DataFrame:
    chosen = _year_param(best, year, focus)
    rows = best.join(F.broadcast(chosen), best["year"] == chosen["_year"], "left_semi")
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_migrants"), "destination_country"))
    ranked = rows.withColumn("_r", rank)
    return ranked.select("destination_country", "total_migrants",
                         log_scale("total_migrants").alias("map_value"),
                         F.when(F.col("_r") <= n, F.col("_r")).cast("int").alias("top_rank"))


def focus_trend(best: DataFrame, focus: str = C.HOME_NAME, y0: int | None = None, y1: int | None = None) -> DataFrame:
    rows = _in_span(best.where(F.col("destination_country") == focus), _span(best, y0, y1))
    return (rows.groupBy("year").agg(F.sum("total_migrants").cast("long").alias("total"))
                .where(F.col("total") > 0).select(F.col("year").cast("int"), "total"))


# -- origins ---------------------------------------------------------------------

def origin_summary(origins_view: DataFrame, minimum: int | None = None) -> DataFrame:
    rows = origins_view if minimum is None else origins_view.where(F.col("total_migrants") >= minimum)
    agg = rows.agg(
        F.min_by(F.struct("origin_country", "total_migrants"),
                 F.struct(-F.col("total_migrants"), F.col("origin_country"))).alias("_top"),
        F.count_distinct("origin_country").cast("long").alias("origins"),
        F.sum("total_migrants").cast("long").alias("total"),
        F.count(F.lit(1)).alias("_rows"))
    return agg.where(F.col("_rows") > 0).select(
        F.col("_top.origin_country").alias("top_origin"),
        _pct(F.col("_top.total_migrants"), F.col("total")).alias("top_share"), "origins", "total")


def _rank_by_total(df: DataFrame, name_col: str) -> F.Column:
    return F.row_number().over(Window.orderBy(F.desc("total_migrants"), F.col(name_col)))


def origins_ranked(origins_view: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    rows = origins_view
    if countries is not None:
        if len(countries) == 0:
            rows = origins_view.where(F.lit(False))
        else:
            rows = origins_view.where(F.col("origin_country").isin(list(countries)))
    # The origin view has one row per origin country: bounded by the country list.
    return rows.select(
        _rank_by_total(rows, "origin_country").cast("int").alias("position"),
        "origin_country", "iso_code", "region", "total_migrants",
        log_scale("total_migrants").alias("map_value"))


def top_origins(origins_view: DataFrame, n: int) -> DataFrame:
    return origins_view.orderBy(F.desc("total_migrants"), "origin_country").limit(n)


def origin_evolution(origins_view: DataFrame, comparison_view: DataFrame, countries: Sequence[str] | None = None,
                     y0: int | None = None, y1: int | None = None) -> DataFrame:
    spark = comparison_view.sparkSession
    if countries is None:
        chosen = top_origins(origins_view, 5).select(F.col("origin_country").alias("destination_country"))
    else:
        chosen = spark.createDataFrame([(c,) for c in countries], "destination_country STRING")
    rows = comparison_view.join(F.broadcast(chosen.distinct()), "destination_country", "left_semi")
    span = _span(comparison_view.where(F.col("year").isNotNull()), y0, y1)
    return _in_span(rows, span).select("destination_country", "year", "total_migrants",
                                       "world_percentage", "source")


def top_origins_flagged(origins_view: DataFrame, n: int = 6, rival: str = C.RIVAL_NAME) -> DataFrame:
    top = top_origins(origins_view, n)
    return top.select(_rank_by_total(top, "origin_country").cast("int").alias("position"),
                      "origin_country", "total_migrants",
                      (F.col("origin_country") == rival).alias("is_rival"))


# -- risk tags -------------------------------------------------------------------

def tagged(risks_view: DataFrame, vocabulary: Sequence[str] = C.RISK_TAGS) -> DataFrame:
    return risks_view.withColumn("tags", extract_tags("risk", vocabulary))


def vocabulary_frame(spark: SparkSession, vocabulary: Sequence[str] = C.RISK_TAGS) -> DataFrame:
    return spark.createDataFrame([(t, i) for i, t in enumerate(vocabulary)], "tag STRING, _vorder INT")


def risk_tag_totals(risks_view: DataFrame, wanted: Sequence[str] | None = None,
                    vocabulary: Sequence[str] = C.RISK_TAGS) -> DataFrame:
    """Cases per tag, overall and within multi-tag labels; every term gets a row."""
    t = tagged(risks_view, vocabulary)
    per_tag = (t.select(F.explode("tags").alias("tag"), "cases", (F.size("tags") >= 2).alias("_combo"))
                .groupBy("tag").agg(F.sum("cases").alias("_cases"),
                                    F.sum(F.when(F.col("_combo"), F.col("cases")).otherwise(0)).alias("_combo_cases")))
    vocab = vocabulary_frame(risks_view.sparkSession, vocabulary)
    if wanted is not None:
        vocab = vocab.where(F.col("tag").isin(list(wanted)))
    out = vocab.join(per_tag, "tag", "left").select(
        "tag", F.coalesce("_cases", F.lit(0)).cast("long").alias("cases"),
        F.coalesce("_combo_cases", F.lit(0)).cast("long").alias("combo_cases"), "_vorder")
    return out.orderBy("_vorder").drop("_vorder")


def risk_combo_summary(risks_view: DataFrame, vocabulary: Sequence[str] = C.RISK_TAGS) -> DataFrame:
    t = tagged(risks_view, vocabulary)
    totals = t.agg(F.coalesce(F.sum("cases"), F.lit(0)).cast("long").alias("total"),
                   F.coalesce(F.sum(F.when(F.size("tags") >= 2, F.col("cases"))), F.lit(0)).cast("long").alias("combined"))
    vocab = vocabulary_frame(risks_view.sparkSession, vocabulary)
    per_tag = risk_tag_totals(risks_view, None, vocabulary).join(vocab, "tag")
    top = per_tag.agg(F.min_by(F.struct("tag", "cases"), F.struct(-F.col("cases"), F.col("_vorder"))).alias("_t"))
    both = combine_rows([totals, top])
    return both.select("total", (F.col("total") - F.col("combined")).alias("single"), "combined",
                       _pct(F.col("combined"), F.col("total")).alias("combined_share"),
                       F.col("_t.tag").alias("top_tag"), F.col("_t.cases").cast("long").alias("top_tag_cases"))


def risk_rows(risks_view: DataFrame, mode: str = "All", tags: Sequence[str] | None = None, ascending: bool = False,
              vocabulary: Sequence[str] = C.RISK_TAGS) -> DataFrame:
    t = tagged(risks_view, vocabulary).withColumn("_combo", F.size("tags") >= 2)
    if mode == "Single":
        t = t.where(~F.col("_combo"))
    elif mode == "Combined":
        t = t.where(F.col("_combo"))
    if tags:
        t = t.where(match_any_tag(F.col("tags"), tags))
    df = combine_rows([t, t.agg(F.sum("cases").alias("_kept"))])
    pct = round_half_even(_pct(F.col("cases"), F.col("_kept")), 1)
    order = F.col("cases").asc() if ascending else F.col("cases").desc()
    # The risk view has one row per distinct risk label: a bounded, small input.
    pos = F.row_number().over(Window.orderBy(order, F.col("risk"), F.col("risk_type")))
    return df.select(
        pos.cast("int").alias("position"), "risk_type", "risk", "cases", "tags", pct.alias("pct"),
        shorten("risk", 55).alias("short"),
        format_label(F.col("cases"), pct, thousands=False).alias("label"),
        F.when(F.col("_combo"), F.lit("Combined")).otherwise(F.lit("Single")).alias("kind")).orderBy("position")


# -- pair comparison ---------------------------------------------------------------

def pair_frame(best: DataFrame, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME,
               y0: int | None = None, y1: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(pair rows, one-row span _y0/_y1); rows are empty unless both sides have rows in the span."""
    rows = best.where(F.col("destination_country").isin(focus, rival)).select(
        F.col("destination_country").alias("country"), "year", "total_migrants",
        F.coalesce(F.col("world_percentage").cast("double"), F.lit(0.0)).alias("world_percentage"))
    span = _span(rows, y0, y1)
    in_span = _in_span(rows, span)
    sides = in_span.agg(F.count_distinct("country").alias("_sides"))
    ok = combine_rows([span, sides]).where(F.col("_sides") == 2).drop("_sides")
    kept = in_span.withColumn("_one", F.lit(1)).join(
        F.broadcast(ok.select(F.lit(1).alias("_one"))), "_one", "left_semi").drop("_one")
    return kept, ok


def pair_series(best: DataFrame, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME,
                y0: int | None = None, y1: int | None = None) -> DataFrame:
    return pair_frame(best, focus, rival, y0, y1)[0]


def _growth(first, last) -> F.Column:
    return F.when(first == 0, F.lit(0.0)).otherwise((last - first) / first * 100)


def _side_stats(ps: DataFrame) -> DataFrame:
    return ps.groupBy("country").agg(
        F.sum("total_migrants").cast("long").alias("total"),
        F.avg("world_percentage").alias("avg_share"),
        F.min_by("total_migrants", "year").alias("_first"),
        F.max_by("total_migrants", "year").alias("_last"),
        F.max("total_migrants").cast("long").alias("peak"),
        F.min_by("year", F.struct(-F.col("total_migrants"), F.col("year"))).alias("peak_year"),
        F.avg("total_migrants").alias("_mean"))


def pair_headline(ps: DataFrame, span: DataFrame, origins_view: DataFrame, focus: str = C.HOME_NAME,
                  rival: str = C.RIVAL_NAME) -> DataFrame:
    st = _side_stats(ps).withColumn("growth", _growth(F.col("_first"), F.col("_last")))
    f = st.where(F.col("country") == focus).select(
        F.col("total").alias("focus_total"), F.col("avg_share").alias("focus_avg_share"),
        F.col("growth").alias("focus_growth"))
    r = st.where(F.col("country") == rival).select(
        F.col("total").alias("rival_total"), F.col("avg_share").alias("rival_avg_share"),
        F.col("growth").alias("rival_growth"))
    flow = origins_view.where(F.lower("origin_country") == rival.lower()).agg(
        F.coalesce(F.max("total_migrants"), F.lit(0)).cast("long").alias("rival_to_focus"))
    both = combine_rows([f, r, flow, span])
    ratio = F.when(F.col("rival_total") == 0, F.lit(float("inf"))).otherwise(
        F.col("focus_total") / F.col("rival_total"))
    return both.select("focus_total", "rival_total", "focus_avg_share", "rival_avg_share",
                       "focus_growth", "rival_growth", ratio.alias("ratio"),
                       F.when(F.col("focus_total") >= F.col("rival_total"), F.lit(focus)).otherwise(F.lit(rival)).alias("bigger"),
                       "rival_to_focus", F.col("_y0").cast("int").alias("y0"), F.col("_y1").cast("int").alias("y1"))


def pair_evolution(ps: DataFrame, metric: str = "total", cumulative: bool = False) -> DataFrame:
    value = F.col("total_migrants" if metric == "total" else "world_percentage").cast("double")
    if cumulative:
        # Per side, ordered by year: one partition per country of the pair.
        w = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
        value = F.sum(value).over(w)
    return ps.select("country", "year", value.alias("value")).withColumn("bubble", clip_lower(F.col("value"), 0.01))


def _pair_sides(spark: SparkSession, focus: str, rival: str) -> DataFrame:
    return spark.createDataFrame([(focus, 0), (rival, 1)], "country STRING, _side INT")


def pair_share(ps: DataFrame, span: DataFrame, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME,
               scope: str = "range") -> DataFrame:
    rows = ps
    if scope == "last":
        rows = _in_span(ps, span.select(F.col("_y1").alias("_y0"), F.col("_y1")))
    sums = rows.groupBy("country").agg(F.sum("total_migrants").alias("_v"))
    sides = _pair_sides(ps.sparkSession, focus, rival)
    sides = sides.withColumn("_one", F.lit(1)).join(F.broadcast(span.select(F.lit(1).alias("_one"))), "_one").drop("_one")
    vals = sides.join(sums, "country", "left").withColumn("value", F.coalesce("_v", F.lit(0)).cast("long"))
    total = vals.agg(F.sum("value").alias("_both"))
    return combine_rows([vals, total]).select(
        "country", "value", _pct(F.col("value"), F.col("_both")).alias("share"), "_side").orderBy("_side").drop("_side")


def pair_yearly_table(ps: DataFrame, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME) -> DataFrame:
    return ps.groupBy("year").agg(
        F.coalesce(F.sum(F.when(F.col("country") == focus, F.col("total_migrants"))), F.lit(0)).cast("long").alias("focus_value"),
        F.coalesce(F.sum(F.when(F.col("country") == rival, F.col("total_migrants"))), F.lit(0)).cast("long").alias("rival_value"),
    ).select(F.col("year").cast("int"), "focus_value", "rival_value").orderBy("year")


def _years(span: DataFrame) -> DataFrame:
    return span.select(F.explode(F.sequence("_y0", "_y1")).alias("year"))


def pair_gap(ps: DataFrame, span: DataFrame, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME) -> DataFrame:
    table = pair_yearly_table(ps, focus, rival)
    out = _years(span).join(table, "year", "left").select(
        F.col("year").cast("int"),
        (F.coalesce("focus_value", F.lit(0)) - F.coalesce("rival_value", F.lit(0))).cast("long").alias("gap"))
    return out.withColumn("ahead", F.when(F.col("gap") >= 0, F.lit(focus)).otherwise(F.lit(rival))).orderBy("year")


def pair_heatmap(ps: DataFrame, span: DataFrame, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME) -> DataFrame:
    sides = _pair_sides(ps.sparkSession, focus, rival).withColumn("_one", F.lit(1))
    cells = _years(span).withColumn("_one", F.lit(1)).join(F.broadcast(sides), "_one").drop("_one")
    vals = ps.groupBy("country", "year").agg(F.sum("total_migrants").alias("_v"))
    return cells.join(vals, ["country", "year"], "left").select(
        "country", F.col("year").cast("int"), F.coalesce("_v", F.lit(0)).cast("long").alias("value"), "_side"
    ).orderBy("_side", "year").drop("_side")


def pair_scaled_risks(tag_totals: DataFrame, headline: DataFrame, scaled: bool = True) -> DataFrame:
    scale = headline.select(F.when(F.col("focus_total") == 0, F.lit(1.0)).otherwise(
        F.col("rival_total") / F.col("focus_total")).alias("_scale"))
    df = tag_totals.withColumn("_one", F.lit(1)).join(
        F.broadcast(scale.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
    factor = F.coalesce(F.col("_scale"), F.lit(1.0)) if scaled else F.lit(1.0)
    return df.select("tag", F.col("cases").cast("long").alias("focus_cases"),
                     round_half_even(F.col("cases") * factor).cast("long").alias("rival_cases"))


def pair_yoy(ps: DataFrame) -> DataFrame:
    # Per side, ordered by year: one partition per country of the pair.
    prev = F.lag("total_migrants").over(Window.partitionBy("country").orderBy("year"))
    cur = F.col("total_migrants").cast("double")
    p = F.col("_prev").cast("double")
    yoy = (F.when(F.col("_prev").isNull(), F.lit(0.0))
            .when(p == 0, F.when(cur > 0, F.lit(float("inf"))).when(cur < 0, F.lit(float("-inf"))).otherwise(F.lit(0.0)))
            .otherwise((cur - p) / p * 100))
    return ps.withColumn("_prev", prev).select("country", F.col("year").cast("int"), yoy.alias("yoy"))


def pair_summary(ps: DataFrame) -> DataFrame:
    st = _side_stats(ps)
    return st.select("country", "total", F.col("_mean").cast("long").alias("mean"), "peak",
                     F.col("peak_year").cast("int"), "avg_share",
                     _growth(F.col("_first"), F.col("_last")).alias("growth"))


def focus_rank_history(best: DataFrame, focus: str = C.HOME_NAME) -> DataFrame:
    """The focus country's rank, figure and share in every year; nulls where it has no positive figure."""
    year = Window.partitionBy("year")  # one year's rows: bounded by the number of countries
    ranked = best.select(
        "year", "total_migrants", (F.col("destination_country") == focus).alias("_focus"),
        F.row_number().over(year.orderBy(F.desc("total_migrants"), "destination_country")).alias("_rank"),
        F.sum("total_migrants").over(year).alias("_sum"))
    hit = F.col("_focus") & (F.col("total_migrants") > 0)
    return ranked.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.max(F.when(hit, F.col("_rank"))).cast("int").alias("rank"), F.count(F.lit(1)).alias("field"),
        F.max(F.when(hit, F.col("total_migrants"))).cast("long").alias("value"),
        F.max(F.when(hit, _pct(F.col("total_migrants"), F.col("_sum")))).alias("share"))
