"""Extract events, latencies, spans and turns from the assistant's JSON Lines traces."""
