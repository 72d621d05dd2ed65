"""Statistical models of lateness, transit time and demand."""
