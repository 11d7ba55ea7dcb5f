"""Models for campaign targeting and evaluation, trained and applied on Spark."""
