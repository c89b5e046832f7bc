"""DataFrame-to-DataFrame analyses; no actions, sessions or paths inside."""
