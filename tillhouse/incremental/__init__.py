"""Incremental jobs that apply change feeds and newly arrived files to stored tables between full refreshes."""
