"""Resumable runs of multiple reports over the same inputs."""

from calltally.plans.report_run import Outcome, ReportRunError, run_reports

__all__ = ["Outcome", "ReportRunError", "run_reports"]
