"""A Spark lakehouse and analytics library for portfolios of corporate health plans."""

from coverlake.functions.dates import Period
from coverlake.jobs.lakehouse import Lakehouse, StageError
from coverlake.plans.entities import Conventions
from coverlake.plans.portfolio import Portfolio, RawPortfolio, StoredPortfolio
from coverlake.plans.stored_gold import GoldPortfolio
from coverlake.session import build_session
from coverlake.sources.storage import scratch_scope

__all__ = [
    "Conventions",
    "GoldPortfolio",
    "Lakehouse",
    "Period",
    "Portfolio",
    "RawPortfolio",
    "StageError",
    "StoredPortfolio",
    "build_session",
    "scratch_scope",
]
