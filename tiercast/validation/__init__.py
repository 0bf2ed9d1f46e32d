"""Validation checks that a run must pass. Failures are collected rather than raised, so one run reports them all."""
