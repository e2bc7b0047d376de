-- Current favourites, as the stream leaves them once every event is absorbed.
{{current_favourites}}
