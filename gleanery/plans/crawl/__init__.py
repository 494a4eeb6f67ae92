"""Crawl control: result pages, requests for the fetcher, redirects and the page archive."""
