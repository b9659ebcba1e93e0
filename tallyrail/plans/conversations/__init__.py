"""Conversation processing for the assistant's request log: turns, history, follow-ups, sessions, responses and cost."""
