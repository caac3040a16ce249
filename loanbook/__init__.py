"""Credit-portfolio analytics on Spark: from core-banking tables to a star schema and reports."""

from loanbook.mart.star import DraftMart, Mart, read_mart
from loanbook.measures.evaluation import evaluate
from loanbook.measures.glossary import describe
from loanbook.operators.levels import Levels
from loanbook.plans.extract import read_extract
from loanbook.plans.loader import OnViolation
from loanbook.plans.refresh import create_mart, refresh_mart
from loanbook.session import build_session
from loanbook.settings import Settings
from loanbook.sources.book import LoanBook, from_frames, read_files
from loanbook.sources.database import DatabaseTable, read_database

__all__ = [
    "DatabaseTable",
    "DraftMart",
    "Levels",
    "LoanBook",
    "Mart",
    "OnViolation",
    "Settings",
    "build_session",
    "create_mart",
    "describe",
    "evaluate",
    "from_frames",
    "read_database",
    "read_extract",
    "read_files",
    "read_mart",
    "refresh_mart",
]
