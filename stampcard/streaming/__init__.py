"""Tables that Structured Streaming keeps up to date as requests and transactions arrive."""
