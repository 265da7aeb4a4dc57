"""Skew-resistant DataFrame operators that Spark lacks. Hot keys are spread across tasks."""
