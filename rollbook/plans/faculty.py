"""Conflict resolution rules for faculty records."""

from rollbook.operators.merge import ConflictRule
from rollbook.plans.pushes import PushRoute
from rollbook.sources.catalog import FACULTY

# The highest version wins, and a tie goes to the later arrival.
FACULTY_PUSH = PushRoute(
    FACULTY, ConflictRule(guards={"version": "version"}), names_all=True
)
