"""Multi-step jobs and the table store they write through."""
