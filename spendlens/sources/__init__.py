"""Readers of the raw inputs and writers of tables and outbound rows."""
