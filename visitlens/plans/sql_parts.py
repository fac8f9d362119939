"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states each job's result in plain SQL over the same tables,
for DuckDB; tests run it next to the Spark plan and compare the rows.
"""

# One label per visitor: 1 when any row bought (transactions > 0) on a return visit (newVisits NULL).
LABELS_CTE_SQL = """
labels AS (
    SELECT fullVisitorId,
           CAST(max(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL
                         THEN 1 ELSE 0 END) AS BIGINT) AS will_buy_on_return_visit
    FROM web_sessions
    GROUP BY fullVisitorId
)"""

# Highest numeric checkout step of a row's hits.
PROGRESS_SQL = (
    "list_max(list_transform(hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT)))"
)


def cents_sql(total: str) -> str:
    """Millionths rounded half away from zero to cents, as a double."""
    return (
        f"(CASE WHEN ({total}) >= 0 THEN (({total}) + 5000) // 10000 "
        f"ELSE -((-({total}) + 5000) // 10000) END) / 100.0"
    )


# Latest stored score per (model, visitor, visit), NULL scores dropped, with the visitor's label.
SCORED_CTE_SQL = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY model_name, fullVisitorId, visitId
            ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM visitor_scores)
    WHERE rn = 1 AND score IS NOT NULL
),
""" + LABELS_CTE_SQL.strip() + """,
scored AS (
    SELECT l.model_name, l.fullVisitorId, l.visitId, l.session_date, l.score,
           coalesce(b.will_buy_on_return_visit, 0) AS label
    FROM latest l LEFT JOIN labels b USING (fullVisitorId)
)"""
