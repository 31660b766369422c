"""Readers for the mailbox tables, the message topic and the lake layers."""
