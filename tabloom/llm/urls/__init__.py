"""URL filtering with allow and block rules, including URL aliases."""
