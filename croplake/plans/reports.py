"""Report jobs: batch summary with dispatch advice, daily Markdown/HTML report,
and control advice per scouted disease name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplake import params
from croplake.functions.scores import online_level
from croplake.operators.latest import last_n_per_key
from croplake.plans import dashboard
from croplake.plans.cleaning import cleaned_table
from croplake.sinks.files import write_csv_single, write_json_lines
from croplake.session import materialize, new_run_dir
from croplake.sources.tables import Tables


# ------------------------------------------------------- batch summary

def dispatch_advice(ranking: DataFrame, top: int = 3) -> DataFrame:
    """Advice sentences for the top-ranked towns (numbers rounded half to even)."""
    area = F.format_string("%.0f", F.bround("area_mu", 0))
    risk = F.format_string("%.1f", F.bround("avg_risk", 1))
    return (ranking.filter(F.col("rank") <= top)
            .select("rank", "town",
                    F.concat(F.lit("向"), F.col("town"),
                             F.lit("优先调度植保无人机、农技员和高湿病害防控药剂，覆盖约 "), area,
                             F.lit(" 亩。")).alias("recommendation"),
                    F.concat(F.lit("平均风险评分 "), risk, F.lit("，高风险地块 "),
                             F.col("high_risk_farms").cast("string"), F.lit(" 个。")).alias("reason"))
            .orderBy("rank"))


def risk_aggregation_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Town ranking, pair counts, recent trend, yearly yield and dispatch advice.

    Writes the ranking as headed CSV and all parts as one JSON record, below
    ``out_dir`` or a new shared folder. Returns the dispatch advice.
    """
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "risk-summary")
    ranking = materialize(dashboard.town_ranking(t.farms), "town-ranking")
    advice = dispatch_advice(ranking)
    pairs = dashboard.pair_counts_of(t.farms, t.inspection_tasks)
    write_csv_single(ranking, f"{out_dir}/town_ranking")
    parts = {
        "town_ranking": ranking,
        "farms_by_crop_and_level": pairs.where("pair_kind = 'crop_level'").drop("pair_kind"),
        "tasks_by_priority_and_status": pairs.where("pair_kind = 'priority_status'").drop("pair_kind"),
        "recent_trend": dashboard.last_dates(t.risk_predictions),
        "yearly_yield": dashboard.yearly(cleaned_table(spark, root, "yield_plot_raw")),
        "dispatch": advice,
    }
    summary = spark.range(1).select(*[
        df.agg(F.collect_list(F.struct(*df.columns))).scalar().alias(name) for name, df in parts.items()])
    write_json_lines(summary, f"{out_dir}/summary")
    return advice


# ------------------------------------------------------- daily report

def markdown_to_html(md: Column) -> Column:
    """Headings of all levels, lists and paragraphs as HTML; other text is escaped."""
    out = md
    for pattern, replacement in (
        ("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), (r"\r\n?", "\n"),
        (r"(?m)^[-*+][ \t]+(.*)$", "<li>$1</li>"),
        (r"(?m)(?:^<li>.*(?:\n|\z))+", "<ul>\n$0\n</ul>\n"),
        *((rf"(?m)^#{{{n}}}[ \t]+(.*)$", f"<h{n}>$1</h{n}>") for n in range(1, 7)),
        (r"(?m)^([^<\s].*)$", "<p>$1</p>"),
        (r"\n\s*\n", "\n"), (r"^\s+|\s+$", ""),
    ):
        out = F.regexp_replace(out, pattern, replacement)
    return out


def report_pages(facts: DataFrame, alerts_by_scope: DataFrame, report_date: Column) -> DataFrame:
    """One page per scope: a summary sentence, the figures, where to go first and open alerts."""
    lines = alerts_by_scope.groupBy("scope").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_o", "line"))), lambda s: s["line"]), "\n").alias("alert_lines"))
    f = facts.join(lines, "scope", "left")
    place = F.when(F.col("scope") == "county", F.lit("全县")).otherwise(F.col("scope"))
    share = F.coalesce(F.try_divide(F.col("high_risk_farms") * 100, F.col("farm_count")), F.lit(0.0))
    number = lambda column, unit: F.concat(F.coalesce(F.format_number(column, 1), F.lit("无数据")), F.lit(unit))
    md = F.concat_ws(
        "\n",
        F.concat(F.lit("# "), place, F.lit(" "), F.date_format(report_date, "yyyy-MM-dd")),
        F.concat(F.lit("风险等级 "), F.coalesce(online_level("avg_risk"), F.lit("未知")), F.lit("，"),
                 F.format_number(share, 1), F.lit("% 的地块为高风险。")),
        F.lit("## 数据"),
        F.concat(F.lit("- 地块 "), F.col("farm_count").cast("string"), F.lit("，面积 "), number("total_area_mu", " 亩")),
        F.concat(F.lit("- 风险均值 "), number("avg_risk", "")), F.concat(F.lit("- 亩产均值 "), number("avg_yield", " kg")),
        F.concat(F.lit("- 调查记录 "), F.col("report_count").cast("string")),
        F.lit("## 优先查看"), F.coalesce(F.col("high_risk_names"), F.lit("无")),
        F.lit("## 预警"), F.coalesce("alert_lines", F.lit("无")))
    return f.select("scope", md.alias("markdown")).withColumn("html", markdown_to_html(F.col("markdown")))


def report_markdown_html(spark: SparkSession, root: str, latest_alerts: int = 5) -> DataFrame:
    """Daily risk report per scope (county and every town) as Markdown and HTML."""
    t = Tables(spark, root)
    facts = dashboard.report_facts(t.farms, t.risk_predictions, cleaned_table(spark, root, "yield_plot_raw"),
                                   cleaned_table(spark, root, "scout_raw"))
    scoped = t.farms.select("farm_id", F.explode(F.array(F.lit("county"), F.col("town"))).alias("scope"))
    line = F.concat(F.lit("- "), F.concat_ws(" | ", F.date_format("created_at", "MM-dd"), "risk_level", "status", "title", "owner"))
    a = t.alerts.join(scoped, "farm_id").select("scope", "created_at", "id", line.alias("line"))
    newest = last_n_per_key(a, "scope", [F.desc("created_at"), F.desc("id")], latest_alerts, "_o")
    report_date = t.risk_predictions.agg(F.max("prediction_date")).scalar()
    return report_pages(facts, newest, report_date)


# ------------------------------------------------------ disease advice

# Control advice by keyword, checked in this order (Chinese or English crop
# words), with the default advice last.
ADVICE_RULES = (
    (("tomato", "番茄"), "摘除发病叶片并带出棚外；上午通风，傍晚前停止浇水。"),
    (("corn", "maize", "玉米"), "沿垄查看下部叶片，记录病株位置；一周后回到同一位置比较。"),
    (("rice", "水稻"), "先晒田两天再复查；停施氮肥，直到新叶恢复正常。"),
    (("wheat", "小麦"), "每块田取五点查穗；雨天前后各查一次。"),
)
DEFAULT_ADVICE = "标记发病植株，三天后再看是否扩大；扩大时请农技站取样。"


def advice_for(name: Column) -> Column:
    lowered = F.lower(name)
    expr = None
    for words, advice in ADVICE_RULES:
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(advice)) if expr is None else expr.when(cond, F.lit(advice))
    return expr.otherwise(F.lit(DEFAULT_ADVICE))


def disease_advice_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Control advice for every scouted disease or pest name (with its crop)."""
    scout = Tables(spark, root).scout_raw
    names = scout.groupBy("disease_name", "crop").agg(F.count(F.lit(1)).alias("visits"))
    # The name is matched first; the crop text decides when the name names no crop.
    text = F.concat_ws(" ", F.col("disease_name"), F.trim(F.col("crop")))
    return names.select("disease_name", "crop", "visits",
                        F.when(advice_for(F.col("disease_name")) != DEFAULT_ADVICE,
                               advice_for(F.col("disease_name")))
                        .otherwise(advice_for(text)).alias("advice"))
