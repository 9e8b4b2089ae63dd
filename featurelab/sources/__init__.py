"""Readers and writers: project tables, headed CSV, stored web pages and images."""
