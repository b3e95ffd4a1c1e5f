from datetime import date

from mergewright.plans.profiles import jobs, matching, search, views
from tests.support import assert_rows, physical_plan, table, write_tables

AVAILABLE = {"status": "active", "is_deleted": False}


def make_embedding(x, y):
    return [x, y] + [0.0] * 30


def test_active_only_filter_accepts_only_known_status_spellings(spark):
    executives_df = table(
        spark,
        "executives",
        [
            {"id": key, "status": status}
            for key, status in enumerate(["ativo", "Ativo", None])
        ],
    )
    assert_rows(
        views.normalize_executives(executives_df, active_only=True).select("id"),
        [("0",)],
    )


def test_only_stemmed_search_matches_inflected_forms(spark):
    resumes = [
        "<p>Reestruturou as DÍVIDAS e a divida</p>",
        "reestruturação de dívida",
        "reestruturação de equipes",
        "de a para",
    ]
    executives_df = table(
        spark,
        "executives",
        [
            {"id": key, "resume_experience": resume}
            for key, resume in enumerate(resumes)
        ],
    )
    queries = ["reestruturação de dívida", "de"]
    assert_rows(
        search.find_by_text(executives_df, queries).select("exec_id", "hits"), [(1, 2)]
    )
    assert_rows(
        search.find_by_text(executives_df, queries, stemmed=True).select(
            "exec_id", "hits"
        ),
        [(0, 3), (1, 2)],
    )


def test_vector_search_returns_no_rows_when_centroid_is_zero(spark):
    opposite_profiles = [
        AVAILABLE | {"id": key, "chair": "CFO", "embedding": make_embedding(key, 0)}
        for key in (-1, 1)
    ]
    assert matching.hybrid_search(
        table(spark, "executives", opposite_profiles), jobs.FINANCE_BRIEF
    ).isEmpty()


def test_ranks_all_executives_by_overall_fit_score(spark):
    matching_profile = AVAILABLE | {
        "chair": "CFO",
        "all_job_titles": ["Controller"],
        "industries_experience": "Varejo, fintech",
    }
    executives = [
        AVAILABLE | {"id": 1, "embedding": make_embedding(1, 0)},
        matching_profile
        | {"id": 2, "embedding": make_embedding(4, 3), "quality_score": 150},
        matching_profile | {"id": 3},
        matching_profile
        | {"id": 4, "embedding": make_embedding(1, 0), "is_deleted": True},
    ]
    opening = {
        "opening_id": 1,
        "title": " CONTROLLER",
        "chair": "cfo",
        "industry": "Fintech",
    }
    openings_df = table(
        spark,
        "job_openings",
        [opening | {"embedding": make_embedding(1, 0)}, {"opening_id": 2}],
    )
    executives = table(spark, "executives", executives)
    ranked_df = matching.rank_candidates(executives, openings_df, keep=3).select(
        "opening_id", "position", "exec_id", "fit"
    )
    assert_rows(
        ranked_df,
        [
            (1, 1, 2, 0.92),
            (1, 2, 4, 0.75),
            (1, 3, 1, 0.6),
            (2, 1, 2, 0.25),
            (2, 2, 1, 0.2),
            (2, 3, 3, 0.2),
        ],
    )
    available_df = matching.rank_candidates(
        executives, openings_df.filter("opening_id = 1"), available_only=True
    )
    assert_rows(available_df.select("exec_id", "fit"), [(2, 0.92), (1, 0.6), (3, 0.55)])


def test_scores_reflect_completeness_and_recent_views_with_one_snapshot_per_day(
    spark, tmp_path, target
):
    complete_profile = dict.fromkeys(
        [
            "name",
            "document",
            "chair",
            "job_title",
            "industries_experience",
            "main_companies",
        ],
        "a, b",
    )
    complete_profile |= dict.fromkeys(
        ["resume_experience", "important_cases"], "word " * 50
    ) | {"embedding": make_embedding(1, 0)}
    profile_views = [
        (1, "2025-05-01"),
        (1, "2025-05-01"),
        (1, "2025-04-01"),
        (2, "2025-05-01"),
        (None, "2025-05-01"),
        (3, "2025-06-01"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        executives=[
            {"id": 1, **complete_profile},
            {"id": 2, "resume_experience": "<p class='long'></p>"},
        ],
        page_views=[
            {
                "company_id": company_id,
                "path": "/executives/1",
                "created_at": f"{day} 10:00:00",
            }
            for company_id, day in profile_views
        ],
    )
    first_date = date(2025, 5, 1)
    second_date = date(2025, 5, 31)
    for day in (first_date, second_date, second_date):
        snapshots_df = jobs.score_profiles(
            spark, data_dir, as_of=day, target_dir=target.root
        )
    assert_rows(
        snapshots_df,
        [
            (first_date, 1, 100, "complete", 5.0, "sought"),
            (second_date, 1, 100, "complete", 3.3333, "seen"),
            (first_date, 2, 0, "thin", 0.0, "unseen"),
            (second_date, 2, 0, "thin", 0.0, "unseen"),
        ],
    )


def test_shortlist_includes_signals_without_rejoining_vectors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        executives=[
            AVAILABLE
            | {
                "id": 1,
                "chair": "CFO",
                "embedding": make_embedding(3, 4),
                "quality_score": 50,
            }
        ],
        job_openings=[
            {"opening_id": 7, "chair": "cfo", "embedding": make_embedding(1, 0)}
        ],
    )
    shortlist_df = jobs.shortlist_candidates(spark, data_dir)
    assert_rows(shortlist_df, [(7, 1, 1, 0.6, True, True, False, False, 0.5, 0.615)])
    assert "vector" not in physical_plan(shortlist_df)
