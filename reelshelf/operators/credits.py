"""Credit aggregations: top actors by country and director-actor collaborations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelshelf.catalog import ACTOR, COUNTRY, DIRECTOR
from reelshelf.functions.formulas import aliased_columns, percent
from reelshelf.operators.analytics import TOP_N
from reelshelf.operators.ranking import top_n_per_group
from reelshelf.operators.skew import lookup_join
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import materialize


def top_actors_by_country(store: Store, n: int = TOP_N) -> DataFrame:
    """Return the ``n`` actors with the most titles per country. A co-production counts for each of its countries."""
    credits_df = store.named_links(COUNTRY, known_only=True).join(
        store.named_links(ACTOR, known_only=True), "show_id"
    )
    counts_df = credits_df.groupBy("country_name", "actor_name").agg(
        *aliased_columns(n_titles="count(DISTINCT show_id)")
    )
    top_actors_df = top_n_per_group(
        counts_df, ["country_name"], [desc("n_titles"), "actor_name"], n
    )
    return top_actors_df.select("country_name", "rank", "actor_name", "n_titles")


def director_actor_pairs(store: Store, min_titles: int = 2) -> DataFrame:
    """Return director-actor pairs sharing at least ``min_titles`` titles, with their percentage of the director's total."""
    release_years_df = store.titles.select("show_id", "release_year")
    director_titles_df = materialize(
        store.tags(DIRECTOR, known_only=True).join(release_years_df, "show_id")
    )
    pairs_df = (
        director_titles_df.join(store.tags(ACTOR, known_only=True), "show_id")
        .groupBy("director_name", "actor_name")
        .agg(
            *aliased_columns(
                n_titles="count(*)",
                first_year="min(release_year)",
                last_year="max(release_year)",
            )
        )
        .filter(f"n_titles >= {min_titles}")
    )
    director_totals_df = materialize(
        director_titles_df.groupBy("director_name").agg(
            *aliased_columns(n_directed="count(*)")
        )
    )
    joined_df = lookup_join(
        pairs_df, director_totals_df, "director_name", size="n_directed"
    )
    return joined_df.selectExpr(
        *pairs_df.columns, f"{percent('n_titles', 'n_directed')} AS pct_of_director"
    )
