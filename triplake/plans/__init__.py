"""Composite jobs: the gate, the Bronze-to-Silver load and the Silver view."""
