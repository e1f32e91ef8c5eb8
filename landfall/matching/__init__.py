"""Entity resolution for businesses stored under multiple customer ids."""
