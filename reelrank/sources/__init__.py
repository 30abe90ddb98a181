"""Raw landing data in, warehouse tables out."""
