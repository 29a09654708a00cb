"""The command-line runner finds jobs by name."""

from __future__ import annotations

import pytest

from tidemark.__main__ import find_job
from tidemark.plans import positions


def test_unknown_or_private_names_are_refused():
    for name in ("no_such_job", "_staged", "COHORT_RETENTION_SQL"):
        with pytest.raises(SystemExit):
            find_job(name)
