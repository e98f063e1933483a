"""Access log jobs: sign-in, accounts, sessions and gateway calls."""
