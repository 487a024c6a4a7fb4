"""Datasets for the five pages of the sales report, and the job that refreshes them."""
