"""Readmission risk analyses built on the star schema."""
