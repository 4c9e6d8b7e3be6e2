"""Business reports.

Every report takes ``(spark, source)`` plus optional parameters and returns a DataFrame.
``source`` is a directory of Parquet extracts or a :class:`~coverlake.plans.portfolio.Portfolio`.
"""

from coverlake.reports.actuarial import claim_cost_projection, insurer_cost_drivers
from coverlake.reports.brokers import (
    broker_diagnostics,
    broker_performance_index,
    broker_totals,
    contracts_in_force,
    expiring_contract_labels,
    expiring_contracts,
    value_at_risk,
)
from coverlake.reports.cohorts import (
    cohort_age_mix,
    cohort_chi_square,
    cohort_profile,
    cohort_stability,
    cohort_transitions,
    kmeans_cohorts,
    standardized_usage,
)
from coverlake.reports.concentration import (
    cost_concentration,
    lorenz_curve,
    member_features,
    top_share,
)
from coverlake.reports.emergency import (
    er_admission_cascade,
    er_flag_by_specialty,
    er_recurrence,
    er_usage_summary,
)
from coverlake.reports.high_cost import (
    frequency_severity,
    hcc_age_profile,
    hcc_demographics,
    hcc_event_mix,
    hcc_specialty_gap,
    high_cost_claimants,
)
from coverlake.reports.hospital import hospital_bill_audit, hospital_episodes
from coverlake.reports.loss_ratio import (
    company_risk_bands,
    earned_vs_annualized,
    employer_risk_ranking,
    loss_ratio_by_company,
    loss_ratio_by_plan,
    loss_ratio_company_month,
    loss_ratio_without_top_claimant,
    monthly_portfolio_trend,
    portfolio_risk_summary,
    prorated_premium,
    technical_loss,
)
from coverlake.reports.prediction import high_cost_prediction
from coverlake.reports.quality import (
    bronze_schema_inference,
    dependency_check,
    duplicate_audit,
    missingness_audit,
    orphan_audit,
    unreadable_values,
)
from coverlake.reports.reconciliation import (
    claim_reconciliation,
    claims_without_exposure,
    post_term_claims,
    reassign_post_term_claims,
    renewal_chains,
    repaired_loss_ratio,
)
from coverlake.reports.sales import (
    best_selling_plans,
    premium_by_company,
    revenue_concentration,
    revenue_mix,
    sales_mix,
)
from coverlake.reports.segments import (
    copay_effect,
    insurer_profile,
    insurer_tests,
    segment_screen,
    surgery_kruskal_wallis,
    usage_spearman,
)
from coverlake.reports.utilization import (
    approx_claim_quantiles,
    approx_distinct_claimants,
    claim_report_labels,
    cost_by_event_group,
    cost_by_event_type,
    cost_by_specialty,
    exposure_adjusted_usage,
)

__all__ = [
    "approx_claim_quantiles",
    "approx_distinct_claimants",
    "best_selling_plans",
    "broker_diagnostics",
    "broker_performance_index",
    "broker_totals",
    "bronze_schema_inference",
    "claim_cost_projection",
    "claim_reconciliation",
    "claim_report_labels",
    "claims_without_exposure",
    "cohort_age_mix",
    "cohort_chi_square",
    "cohort_profile",
    "cohort_stability",
    "cohort_transitions",
    "company_risk_bands",
    "contracts_in_force",
    "copay_effect",
    "cost_by_event_group",
    "cost_by_event_type",
    "cost_by_specialty",
    "cost_concentration",
    "dependency_check",
    "duplicate_audit",
    "earned_vs_annualized",
    "employer_risk_ranking",
    "er_admission_cascade",
    "er_flag_by_specialty",
    "er_recurrence",
    "er_usage_summary",
    "expiring_contract_labels",
    "expiring_contracts",
    "exposure_adjusted_usage",
    "frequency_severity",
    "hcc_age_profile",
    "hcc_demographics",
    "hcc_event_mix",
    "hcc_specialty_gap",
    "high_cost_claimants",
    "high_cost_prediction",
    "hospital_bill_audit",
    "hospital_episodes",
    "insurer_cost_drivers",
    "insurer_profile",
    "insurer_tests",
    "kmeans_cohorts",
    "lorenz_curve",
    "loss_ratio_by_company",
    "loss_ratio_by_plan",
    "loss_ratio_company_month",
    "loss_ratio_without_top_claimant",
    "member_features",
    "missingness_audit",
    "monthly_portfolio_trend",
    "orphan_audit",
    "portfolio_risk_summary",
    "post_term_claims",
    "premium_by_company",
    "prorated_premium",
    "reassign_post_term_claims",
    "renewal_chains",
    "repaired_loss_ratio",
    "revenue_concentration",
    "revenue_mix",
    "sales_mix",
    "segment_screen",
    "standardized_usage",
    "surgery_kruskal_wallis",
    "technical_loss",
    "top_share",
    "unreadable_values",
    "usage_spearman",
    "value_at_risk",
]
