-- Season records flattened: split fields as columns, null numbers 0, names lower-cased.
SELECT year, teamId AS teamid, team, conference, division,
  CASE WHEN isnan(expectedWins) THEN 0.0 ELSE coalesce(expectedWins, 0.0) END AS expectedwins,
  coalesce(total.games, 0) AS total_games,
  coalesce(total.wins, 0) AS total_wins,
  coalesce(total.losses, 0) AS total_losses,
  coalesce(total.ties, 0) AS total_ties,
  coalesce(conferenceGames.games, 0) AS conferencegames_games,
  coalesce(conferenceGames.wins, 0) AS conferencegames_wins,
  coalesce(conferenceGames.losses, 0) AS conferencegames_losses,
  coalesce(conferenceGames.ties, 0) AS conferencegames_ties,
  coalesce(homeGames.games, 0) AS homegames_games,
  coalesce(homeGames.wins, 0) AS homegames_wins,
  coalesce(homeGames.losses, 0) AS homegames_losses,
  coalesce(homeGames.ties, 0) AS homegames_ties,
  coalesce(awayGames.games, 0) AS awaygames_games,
  coalesce(awayGames.wins, 0) AS awaygames_wins,
  coalesce(awayGames.losses, 0) AS awaygames_losses,
  coalesce(awayGames.ties, 0) AS awaygames_ties
FROM records
