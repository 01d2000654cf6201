"""Whole-report jobs composed from the operators: summary, text, snapshot and report builds."""
