"""Business rules for classifying members, claims and companies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.measures import reaches_percent
from coverlake.functions.quoting import quoted

# The ten age bands defined by Brazilian health-plan regulation, with inclusive upper bounds.
AGE_BANDS = {
    "0-18": 18,
    "19-23": 23,
    "24-28": 28,
    "29-33": 33,
    "34-38": 38,
    "39-43": 43,
    "44-48": 48,
    "49-53": 53,
    "54-58": 58,
    "59+": None,
}

# Contract statuses used in report logic.
CANCELLED = "CANCELADO"
RENEWED = "RENOVADO"

# Event types used in report logic.
EMERGENCY_VISIT = "PRONTO-SOCORRO"
ADMISSION = "INTERNACAO"
SURGERY = "CIRURGIA"

# Event types by group. All other types, including null, are classified as elective.
URGENT = "URGENCIA"
DIAGNOSTIC = "DIAGNOSTICO"
HOSPITAL = "HOSPITALAR"
ELECTIVE = "ELETIVO"
EVENT_GROUP_TYPES = {
    URGENT: (EMERGENCY_VISIT,),
    DIAGNOSTIC: ("EXAME", "EXAME DE IMAGEM"),
    HOSPITAL: (ADMISSION, SURGERY),
}

# Specialties that an outpatient clinic can handle, which makes an emergency visit avoidable.
OUTPATIENT_SPECIALTIES = (
    "CLINICA GERAL",
    "PEDIATRIA",
    "DERMATOLOGIA",
    "OFTALMOLOGIA",
    "GINECOLOGIA",
    "OTORRINOLARINGOLOGIA",
    "NUTRICAO",
    "ENDOCRINOLOGIA",
    "PSIQUIATRIA",
)


@dataclass(frozen=True)
class RiskThresholds:
    """Loss ratio thresholds, in percent, for flagging at-risk companies.

    Expenses and commission take about 30% of premium, so a contract stops being profitable at
    ``alert``. At ``critical``, claims alone consume the entire premium.
    """

    watch: float = 65
    alert: float = 70
    critical: float = 100


STANDARD_THRESHOLDS = RiskThresholds()


def age_band(age_col: str, null_label: str | None = None) -> Column:
    """Map an age column to its regulatory band, using ``null_label`` for null ages."""
    when_clauses = (
        f"WHEN {quoted(age_col)} {'IS NOT NULL' if max_age is None else f'<= {max_age}'} THEN '{band}'"
        for band, max_age in AGE_BANDS.items()
    )
    return F.coalesce(F.expr(f"CASE {' '.join(when_clauses)} END"), F.lit(null_label))


def event_group(event_type: str = "tipo_evento") -> Column:
    """Map an event type to its event group."""
    group_by_type = F.create_map(
        *(
            F.lit(text)
            for group, event_types in EVENT_GROUP_TYPES.items()
            for name in event_types
            for text in (name, group)
        )
    )
    return F.coalesce(
        F.try_element_at(group_by_type, F.col(event_type)), F.lit(ELECTIVE)
    )


def is_avoidable_visit(
    event_type: str = "tipo_evento", specialty: str = "especialidade"
) -> Column:
    """Return whether a claim is an emergency visit in an outpatient specialty; never null."""
    is_outpatient = F.col(specialty).isin(*OUTPATIENT_SPECIALTIES)
    return F.coalesce(
        (F.col(event_type) == EMERGENCY_VISIT) & is_outpatient, F.lit(False)
    )


def has_copay(copay_col: str) -> Column:
    """Return whether a plan's copay column equals ``SIM`` (yes); never null."""
    return F.col(copay_col).eqNullSafe("SIM")


def risk_band(
    claim_cost: str, premium: str, thresholds: RiskThresholds = STANDARD_THRESHOLDS
) -> Column:
    """Classify the exact loss ratio as ``critical``, ``alert`` or ``acceptable``.

    Returns null if the ratio is undefined.
    """
    is_flagged = reaches_percent(claim_cost, premium, thresholds.alert)
    return (
        F.when(reaches_percent(claim_cost, premium, thresholds.critical), "critical")
        .when(is_flagged, "alert")
        .when(~is_flagged, "acceptable")
    )
