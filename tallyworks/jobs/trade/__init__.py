"""Data wrangling and reporting jobs for wholesale orders, parts and customers."""
