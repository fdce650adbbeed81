"""Generate plain-language insights about a catalog, ranked by importance.

Each rule defines a metric, a score and text templates. A rule whose metric is null produces no insight.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelshelf.catalog import COUNTRY, GENRE
from reelshelf.functions.formulas import (
    literal,
    aliased_columns,
    isin_expr,
    percent,
    inline_rows_expr,
    total,
)
from reelshelf.functions.text import LIST_SEPARATOR
from reelshelf.operators.analytics import (
    count_links_by_name,
    movie_runtime_by_decade,
    count_titles_by,
    count_yearly_additions,
)
from reelshelf.operators.combine import join_summaries
from reelshelf.operators.kpis import display_text, compute_kpis
from reelshelf.operators.ranking import top
from reelshelf.operators.statistics import PEAK_YEAR_EXPR
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import materialize

# The ratings that mark content for teenagers and adults.
MATURE_RATINGS = ("TV-MA", "TV-14", "R", "NC-17")


@dataclass(frozen=True)
class InsightRule:
    """The definition of one insight.

    ``score``, ``high`` and ``middle`` are SQL expressions in which ``{x}`` is the metric; the last two are the
    conditions for those verdicts. In ``sentence`` and ``evidence``, ``{column:unit}`` interpolates a metric and
    ``{wording}`` is the entry of ``wording`` for the verdict, or for the value of the metric ``worded_by``.
    ``aside`` is appended to the evidence, unless it references a null metric.
    """

    key: str
    category: str
    metric: str
    score: str
    sentence: str
    evidence: str
    high: str | None = None
    middle: str = "false"
    wording: Mapping[str, str] = field(default_factory=dict)
    worded_by: str | None = None
    aside: str = ""

    @property
    def verdict(self) -> str:
        """The SQL expression for the verdict, which is null if the rule has no ``high`` condition."""
        if self.high is None:
            return "string(NULL)"
        return f"CASE WHEN {self.high} THEN 'high' WHEN {self.middle} THEN 'middle' ELSE 'low' END".format(
            x=self.metric
        )

    def fill_in(self, template: str) -> str:
        """Return the SQL expression that renders ``template``."""
        parts = []
        for text, name, unit, _ in Formatter().parse(template):
            parts.append(literal(text))
            if name == "wording":
                cases = " ".join(
                    f"WHEN {literal(case)} THEN {literal(phrase)}"
                    for case, phrase in self.wording.items()
                )
                parts.append(f"CASE {self.worded_by or self.verdict} {cases} END")
            elif name:
                parts.append(display_text(name, unit) if unit else f"string({name})")
        return f"concat({', '.join(parts)})"


RULES = (
    InsightRule(
        "composition",
        "Composition",
        "movie_share",
        score="45 + 2 * abs({x} - 50)",
        high="{x} >= 60",
        middle="{x} > 40",
        sentence="Movies make up {movie_share:percent} of all titles, so {wording}.",
        wording={
            "high": "they set the tone",
            "middle": "neither format dominates",
            "low": "series set the tone",
        },
        evidence="{movies:count} movies and {tv_shows:count} series",
        aside=", or {movies_per_series:factor} as many movies",
    ),
    InsightRule(
        "growth_peak",
        "Growth",
        "peak_added",
        score="90",
        sentence="No year brought more titles than {peak_year}, when {peak_added:count} arrived{wording}.",
        wording={
            "high": "; no full year has followed",
            "cooled": "; additions have slowed since",
            "climbing": "",
        },
        worded_by="growth_trend",
        evidence="{added_latest_year:count} in {latest_year}, the last full year",
    ),
    InsightRule(
        "growth_cagr",
        "Growth",
        "additions_cagr",
        score="55 + {x} / 2",
        high="{x} >= 30",
        middle="{x} >= 10",
        sentence="From {start_year} to {latest_year}, additions changed by {additions_cagr:percent} a year: {wording}.",
        wording={
            "high": "fast growth",
            "middle": "solid growth",
            "low": "little or no growth",
        },
        evidence="{yoy_growth:percent} in the last of these years",
    ),
    InsightRule(
        "freshness",
        "Freshness",
        "new_release_share",
        score="40 + abs({x} - 50)",
        high="{x} >= 50",
        sentence="{new_release_share:percent} of dated titles arrived by the year after their release; {wording}.",
        wording={"high": "new releases lead", "low": "older titles lead"},
        evidence="a median wait of {median_add_lag:years}",
    ),
    InsightRule(
        "geography",
        "Geography",
        "top_three_share",
        score="{x} + 12",
        high="{x} >= 50",
        sentence="{top_three_share:percent} of country credits go to {top_three_countries}; {wording}.",
        wording={
            "high": "few countries carry the catalog",
            "low": "most come from elsewhere",
        },
        evidence="{distinct_countries:count} countries in all",
    ),
    InsightRule(
        "international",
        "Geography",
        "international_share",
        score="40 + abs({x} - 50)",
        high="{x} >= 50",
        sentence="{international_share:percent} of titles with a known country were made wholly abroad, {wording}.",
        wording={"high": "at least half", "low": "a minority"},
        evidence="{distinct_countries:count} countries in all",
    ),
    InsightRule(
        "genre_leader",
        "Genre",
        "top_genre_share",
        score="60",
        sentence="{top_genre} is the largest genre, with {top_genre_share:percent} of all genre links.",
        evidence="{distinct_genres:count} genres in use",
    ),
    InsightRule(
        "genre_diversity",
        "Genre",
        "effective_genres",
        score="52",
        high="{x} >= 15",
        sentence="The mix is as varied as {effective_genres:index} genres of equal size, which is {wording}.",
        wording={"high": "wide", "low": "narrow"},
        evidence="{distinct_genres:count} genres in use",
    ),
    InsightRule(
        "ratings",
        "Content",
        "mature_share",
        score="40 + abs({x} - 50)",
        sentence="{mature_share:percent} of rated titles are meant for teenagers or adults.",
        evidence="rated " + LIST_SEPARATOR.join(MATURE_RATINGS),
    ),
    InsightRule(
        "runtime_trend",
        "Format",
        "peak_decade",
        score="48",
        sentence="Movies of the {peak_decade}s run longest, {peak_runtime:minutes} on average{wording}.",
        wording={"shorter": "; those of the latest decade are shorter", "longer": ""},
        worded_by="runtime_trend",
        evidence="a median of {median_movie_runtime:minutes} over all decades",
    ),
    InsightRule(
        "tv_brevity",
        "Format",
        "one_season_share",
        score="{x} - 15",
        sentence="{one_season_share:percent} of series have a single season.",
        evidence="a median of {median_tv_seasons:index} seasons",
    ),
)


def _compute_title_shares(counts: DataFrame) -> DataFrame:
    movie_count = total("n", where="type = 'Movie'")
    has_seasons = "duration_unit = 'Seasons'"
    one_season_share = percent(
        total("n", where=f"{has_seasons} AND duration_value = 1"),
        total("n", where=has_seasons),
    )
    mature_count = total("n", where=isin_expr("rating", MATURE_RATINGS))
    return counts.agg(
        *aliased_columns(
            movie_share=percent(movie_count, "sum(n)"),
            movies_per_series=f"try_divide({movie_count}, sum(n) - {movie_count})",
            mature_share=percent(mature_count, total("n", where="rating IS NOT NULL")),
            one_season_share=f"coalesce({one_season_share}, 0)",
        )
    )


def _compute_growth_peak(counts: DataFrame) -> DataFrame:
    yearly_additions = count_yearly_additions(counts, n="n").selectExpr(
        "*", "max(year_added) OVER () - 1 AS last_full"
    )
    trend = f"""
        CASE WHEN max(last_full) <= {PEAK_YEAR_EXPR} THEN 'high'
             WHEN max(CASE WHEN year_added = last_full THEN titles_added END) < max(titles_added) THEN 'cooled'
             WHEN count(*) > 0 THEN 'climbing' END"""
    return yearly_additions.agg(
        *aliased_columns(
            peak_year=PEAK_YEAR_EXPR, peak_added="max(titles_added)", growth_trend=trend
        )
    )


def _compute_top_countries(store: Store) -> DataFrame:
    counts = count_links_by_name(store, COUNTRY, known_only=True).selectExpr(
        "*", "sum(n_titles) OVER () AS n_links"
    )
    country_names = f"array_join(sort_array(collect_list(struct(rank, country_name))).country_name, {literal(LIST_SEPARATOR)})"
    return top(counts, [desc("n_titles"), "country_name"], 3).agg(
        *aliased_columns(
            top_three_countries=f"CASE WHEN count(*) > 0 THEN {country_names} END",
            top_three_share=percent("sum(n_titles)", "max(n_links)"),
        )
    )


def _compute_runtime_peak(counts: DataFrame) -> DataFrame:
    trend = """
        CASE WHEN max_by(avg_runtime_min, decade) < max(avg_runtime_min) THEN 'shorter'
             WHEN count(avg_runtime_min) > 0 THEN 'longer' END"""
    peak_decade = "min_by(decade, struct(-avg_runtime_min, decade)) FILTER (WHERE avg_runtime_min IS NOT NULL)"
    runtime_by_decade = movie_runtime_by_decade(counts, n="n")
    return runtime_by_decade.agg(
        *aliased_columns(
            peak_decade=peak_decade,
            peak_runtime="max(avg_runtime_min)",
            runtime_trend=trend,
        )
    )


def compute_insight_metrics(store: Store, counts: DataFrame) -> DataFrame:
    """Return one row with the peaks, trends, top values and shares that the rules need in addition to the KPIs."""
    top_genre = count_links_by_name(store, GENRE).agg(
        *aliased_columns(top_genre="min_by(genre_name, struct(-n_titles, genre_name))")
    )
    return join_summaries(
        _compute_title_shares(counts),
        _compute_growth_peak(counts),
        _compute_top_countries(store),
        top_genre,
        _compute_runtime_peak(counts),
    )


def importance(score: str) -> str:
    """Return a SQL expression that clamps ``score`` to 0..100 and rounds it half-to-even to an integer."""
    return f"int(bround(greatest(0, least(100, {score}))))"


def rank_insights(
    metrics: DataFrame, rules: Sequence[InsightRule] = RULES
) -> DataFrame:
    """Apply the rules to one row of KPIs and insight metrics. Rank by importance, breaking ties by rule order."""
    insights_expr = inline_rows_expr(
        {
            "rule_no": str(rule_no),
            "insight_key": literal(rule.key),
            "category": literal(rule.category),
            "metric_value": f"double({rule.metric})",
            "importance": importance(rule.score.format(x=rule.metric)),
            "verdict": rule.verdict,
            "sentence": rule.fill_in(rule.sentence),
            "evidence": f"concat_ws('', {rule.fill_in(rule.evidence)}, {rule.fill_in(rule.aside)})",
        }
        for rule_no, rule in enumerate(rules)
    )
    rank_expr = "row_number() OVER (ORDER BY importance DESC, rule_no) AS rank"
    insights = metrics.selectExpr(insights_expr).filter("metric_value IS NOT NULL")
    return insights.selectExpr(
        "insight_key",
        "category",
        "metric_value",
        "importance",
        rank_expr,
        "verdict",
        "sentence",
        "evidence",
    )


def generate_insights(store: Store, rules: Sequence[InsightRule] = RULES) -> DataFrame:
    """Return the ranked insights for a store."""
    counts = materialize(count_titles_by(store.titles))
    return rank_insights(
        join_summaries(
            compute_kpis(store, counts), compute_insight_metrics(store, counts)
        ),
        rules,
    )


def key_insights(ranked_insights: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` insights by rank."""
    return ranked_insights.filter(f"rank <= {n}")


def group_insights_by_category(ranked_insights: DataFrame) -> DataFrame:
    """Sort insights by category and rank; ``category_no`` orders the categories by their top-ranked insight."""
    with_best_rank = ranked_insights.selectExpr(
        "*", "min(rank) OVER (PARTITION BY category) AS best"
    )
    numbered = with_best_rank.selectExpr(
        "dense_rank() OVER (ORDER BY best) AS category_no", *ranked_insights.columns
    )
    return numbered.orderBy("category_no", "rank")
