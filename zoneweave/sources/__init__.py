"""Readers and writers: landed tables, CRM pages, CSV tiers and dated snapshots."""
