"""Composed jobs and the snapshot store they write to."""
