"""Structured Streaming forms of the job: staged kept logins and alerts per closed window."""
